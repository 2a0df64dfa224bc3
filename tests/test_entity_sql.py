"""The entity jobs agree with their reference SQL on real and odd tables."""

from __future__ import annotations

import pytest

from adlake.plans import entities, entities_sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

CASES = [
    (entities.current_entities, entities_sql.CURRENT_ENTITIES_SQL),
    (entities.business_account_pairs, entities_sql.BUSINESS_ACCOUNT_PAIRS_SQL),
    (entities.account_business, entities_sql.ACCOUNT_BUSINESS_SQL),
    (entities.list_accounts, entities_sql.LIST_ACCOUNTS_SQL),
    (entities.account_roster_diff, entities_sql.ACCOUNT_ROSTER_DIFF_SQL),
    (entities.roster_counts, entities_sql.ROSTER_COUNTS_SQL),
    (entities.sync_accounts, entities_sql.SYNC_ACCOUNTS_SQL),
    (entities.sync_campaigns, entities_sql.SYNC_CAMPAIGNS_SQL),
    (entities.sync_audiences, entities_sql.SYNC_AUDIENCES_SQL),
    (entities.sync_ads, entities_sql.SYNC_ADS_SQL),
    (entities.sync_creatives, entities_sql.SYNC_CREATIVES_SQL),
    (entities.creative_channels, entities_sql.CREATIVE_CHANNELS_SQL),
    (entities.ad_set_packages, entities_sql.AD_SET_PACKAGES_SQL),
    (entities.applications, entities_sql.APPLICATIONS_SQL),
    (entities.entity_hierarchy, entities_sql.ENTITY_HIERARCHY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck_for(root), sql)
