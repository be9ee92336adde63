import pytest

from ledgerloom.__main__ import main, resolve
from ledgerloom.plans import reports
from ledgerloom.streaming import changes


def test_resolve_jobs():
    assert resolve("reports.market_share_report") is reports.market_share_report
    assert resolve("streaming.changes.relay_change_topic") is changes.relay_change_topic
    with pytest.raises(SystemExit):
        resolve("reports._in")


def test_main_writes_the_result(spark, small, workdir):
    main(["reports.spend_bands", small, f"{workdir}/bands", "--format", "json"])
    assert spark.read.json(f"{workdir}/bands").count() == 5
