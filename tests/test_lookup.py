"""Direct reads: detail lookup, list projection and keyword files."""

from __future__ import annotations

from trialscope.operators import lookup
from trialscope.sources.tables import read_table


def test_trial_by_id(spark, any_dir):
    trials = read_table(spark, any_dir, "trials")
    some = trials.select("nct_id").first().nct_id
    rows = lookup.trial_by_id(trials, some).collect()
    assert len(rows) == 1 and rows[0].nct_id == some
    assert "trial" not in rows[0].asDict()
    assert lookup.trial_by_id(trials, "NCT00000000-missing").count() == 0
    plan = lookup.trial_by_id(trials, some)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "nct_id" in plan


def test_list_columns_prunes(spark, any_dir):
    df = lookup.list_columns(read_table(spark, any_dir, "trials"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "brief_summary" not in plan and "trial:" not in plan


def test_keyword_file(spark, tmp_path):
    path = tmp_path / "keywords.txt"
    path.write_text("  breast cancer \n\n asthma \n   \nHeart Failure\n", encoding="utf-8")
    got = [r.keyword for r in lookup.keyword_file(spark, str(path)).collect()]
    assert got == ["breast cancer", "asthma", "Heart Failure"]
