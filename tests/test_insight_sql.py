"""The insight jobs and rollups agree with their reference SQL on real and odd tables."""

from __future__ import annotations

import pytest

from adlake.operators import latest
from adlake.plans import insights, insights_sql, rollups, rollups_sql
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir, duck_for

CASES = [
    (insights.load_daily_insights, insights_sql.LOAD_DAILY_INSIGHTS_SQL),
    (insights.ad_name_parts_table, insights_sql.AD_NAME_PARTS_SQL),
    (insights.insight_action_maps, insights_sql.INSIGHT_ACTION_MAPS_SQL),
    (insights.insight_quality_counts, insights_sql.INSIGHT_QUALITY_COUNTS_SQL),
    (insights.late_arrivals, insights_sql.LATE_ARRIVALS_SQL),
    (insights.restatement_deltas, insights_sql.RESTATEMENT_DELTAS_SQL),
    (insights.report_load_counts, insights_sql.REPORT_LOAD_COUNTS_SQL),
    (insights.lookback_days, insights_sql.LOOKBACK_DAYS_SQL),
    (rollups.spend_by_code_region, rollups_sql.SPEND_BY_CODE_REGION_SQL),
    (rollups.campaign_daily_spend, rollups_sql.CAMPAIGN_DAILY_SPEND_SQL),
    (rollups.cpi_by_demographic, rollups_sql.CPI_BY_DEMOGRAPHIC_SQL),
    (rollups.top_ads_by_installs, rollups_sql.TOP_ADS_BY_INSTALLS_SQL),
    (rollups.spend_spikes, rollups_sql.SPEND_SPIKES_SQL),
    (rollups.rolling_ad_spend, rollups_sql.ROLLING_AD_SPEND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck_for(root), sql)


def test_large_tables_are_loaded_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 20, raising=False)
    rows = insights.load_daily_insights(spark, data_dir("odd"))
    assert_same(rows, duck_for(data_dir("odd")), insights_sql.LOAD_DAILY_INSIGHTS_SQL)
    assert "REPARTITION_BY_NUM" in rows._jdf.queryExecution().toString()


def test_odd_documents_load_alike_whether_figures_are_parsed_before_or_after_the_choice(spark):
    # Documents made up for the test; the later of two for a day wins, however odd its figures are.
    key = '"ad_id": "%s", "date_start": "2024-07-01"'
    ends = ["", ', "actions": 5', ', "actions": [5]', ', "actions": [null]', ', "spend": {"a": 1}', ', "ad_name": 01', ', "other": NaN', '}, {"a": 1']
    texts = ["{" + key % n + end + "}" for n, end in enumerate(ends)]
    good = ["{" + key % n + ', "spend": "1.5", "actions": [{"action_type": "link_click", "value": "2"}]}' for n in range(len(ends))]
    odd = [None, "", "[]", "{}", '{"ad_id": null, "date_start": "2024-07-01"}', '{"ad_id": 7, "date_start": "2024-07-01"}', '{"ad_id": "7"}']
    rows = [(seq, "r", "7", None, text) for seq, text in enumerate([*good, *texts, *texts, *odd])]
    docs = spark.createDataFrame([*rows, *rows[-9:]], "seq bigint, report_id string, account_id string, fetched_at timestamp, json string")
    before = spark_rows(insights.current_insights(docs).select(*insights.LOAD_COLUMNS))[1]
    after = spark_rows(insights.load_daily_insights_from(docs))[1]
    assert sorted(after, key=repr) == sorted(before, key=repr)
    assert len(after) == len(ends) and sum(row[-1] in good for row in after) == 3
