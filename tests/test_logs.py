"""Log, text, dimension and streaming jobs against their SQL statements."""

import pytest

from strata.plans import dimensions, logs
from strata.streaming import jobs as streaming
from tests.conftest import assert_same_rows

CASES = [
    (dimensions.goods_dimension_job, dimensions.GOODS_DIMENSION_SQL),
    (dimensions.items_dimension_job, dimensions.ITEMS_DIMENSION_SQL),
    (dimensions.item_types_dimension_job, dimensions.ITEM_TYPES_DIMENSION_SQL),
    (dimensions.item_hierarchy_job, dimensions.ITEM_HIERARCHY_SQL),
    (dimensions.export_items_json_job, dimensions.EXPORT_ITEMS_JSON_SQL),
    (logs.client_log_delivery_lag_job, logs.CLIENT_LOG_DELIVERY_LAG_SQL),
    (logs.validate_client_log_fields_job, logs.VALIDATE_CLIENT_LOG_FIELDS_SQL),
    (logs.word_count_job, logs.WORD_COUNT_SQL),
    (logs.extract_phone_numbers_job, logs.EXTRACT_PHONE_NUMBERS_SQL),
    (logs.normalize_chat_lines_job, logs.NORMALIZE_CHAT_LINES_SQL),
    (logs.search_chat_lines_job, logs.SEARCH_CHAT_LINES_SQL),
    (logs.describe_amounts_job, logs.DESCRIBE_AMOUNTS_SQL),
    (logs.preview_sorted_job, logs.PREVIEW_SORTED_SQL),
    (streaming.client_log_ingest_job, logs.CLIENT_LOG_INGEST_SQL),
    (streaming.client_log_envelope_ingest_job, logs.CLIENT_LOG_ENVELOPE_INGEST_SQL),
    (streaming.people_stream_sql_job, logs.PEOPLE_STREAM_SQL_SQL),
    (streaming.people_stream_to_csv_job, logs.PEOPLE_STREAM_TO_CSV_SQL),
    (streaming.running_word_count_job, logs.RUNNING_WORD_COUNT_SQL),
    (streaming.running_word_count_table_job, logs.RUNNING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, job, sql):
    folder, con = dataset
    assert_same_rows(job(spark, folder), con, sql)
