"""Each query with reference SQL returns exactly the reference's rows at sf0.01."""

from __future__ import annotations

from pathlib import Path

import pytest

from funnelkit.plans import jobs
from tests.compare import compare, sql_files

SQL = sql_files(Path(jobs.__file__).resolve().parent.parent / "sql")

# On the odd tables these queries meet distinct rows that share a key, where
# the choice of row is open; the reference SQL cannot fix it.
OPEN_TIES_ON_ODD = {"install_login_rate", "touchpoints"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, folder):
    """``odd`` is the small copy with nulls, repeated rows and repeated keys."""
    if folder == "odd" and name in OPEN_TIES_ON_ODD:
        pytest.skip("choice between rows sharing a key is open")
    job = getattr(jobs, f"{name}_job")
    only_spark, only_ref = compare(job(spark, f"{data_root}/{folder}"), SQL[name], f"{data_root}/{folder}")
    assert not only_spark and not only_ref, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_ref.values())} only in reference, e.g. {list(only_ref)[:3]}")
