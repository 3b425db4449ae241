"""The command-line runner resolves jobs by module and name."""

import pytest

from shopfloor.__main__ import main, resolve
from shopfloor.plans import loyalty
from shopfloor.streaming import balances
from tests.conftest import data_dir


def test_resolves_plan_and_stream_jobs():
    assert resolve("loyalty.customer_spend_job") is loyalty.customer_spend_job
    assert resolve("balances.balance_stream_job") is balances.balance_stream_job


@pytest.mark.parametrize("name", ["loyalty.customer_spend", "nowhere.x_job", "loyalty.menu_lookup"])
def test_rejects_what_is_not_a_job(name):
    with pytest.raises(SystemExit):
        resolve(name)


def test_writes_a_result(spark, tmp_path):
    out = str(tmp_path / "spend")
    main(["loyalty.customer_spend_job", data_dir("sf0.001"), "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["customer_id", "spend"] and written.count() > 0
