"""Topic and registry jobs agree with their equivalent SQL on the odd and small tables."""

from __future__ import annotations

import os

import pytest

from rowtide.plans import topics
from sqlcheck import assert_same

CASES = [
    (topics.classify_frames, topics.CLASSIFY_FRAMES_SQL),
    (topics.schema_ids, topics.SCHEMA_ID_SQL),
    (topics.attach_schemas, topics.ATTACH_SCHEMAS_SQL),
    (topics.latest_schemas, topics.LATEST_SCHEMAS_SQL),
    (topics.topic_stats, topics.TOPIC_STATS_SQL),
    (topics.offset_gaps, topics.OFFSET_GAPS_SQL),
    (topics.schema_version_usage, topics.SCHEMA_VERSION_USAGE_SQL),
    (topics.filter_tables, topics.FILTER_TABLES_SQL),
    (topics.route_topics, topics.ROUTE_TOPICS_SQL),
    (topics.replay_topic_range, topics.REPLAY_TOPIC_RANGE_SQL),
    (topics.preview, topics.PREVIEW_SQL),
    (topics.split_frame, topics.SPLIT_FRAME_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), folder, sql)
