"""Every job with a SQL statement of its result matches that SQL run in DuckDB.

Runs on the smallest data folder and on the folder of odd rows (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import duckdb
import pytest

from kvspark.plans import categories, pages, phrases, runs, stores, words
from tests.helpers import bag

TABLES = ("phrase_entries", "phrase_lines", "web_page_entries", "mixed_entries", "page_lines", "cache_writes",
          "tally_entries", "tsv_lines", "documents")

CASES = [
    (words.document_word_store, words.DOCUMENT_WORD_COUNT_SQL),
    (words.phrase_word_counts, words.WORD_COUNT_SQL),
    (words.segment_word_counts, words.SEGMENT_WORD_COUNT_SQL),
    (words.word_count_into_store, words.WORD_COUNT_UPSERT_SQL),
    (words.file_word_count_to_text, words.FILE_WORD_COUNT_LINES_SQL),
    (words.word_count_to_text, words.WORD_COUNT_LINES_SQL),
    (words.file_word_count_into_store, words.FILE_WORD_COUNT_UPSERT_SQL),
    (words.phrase_tokens, words.TOKENS_SQL),
    (words.word_key_pairs, words.WORD_KEY_PAIRS_SQL),
    (words.user_code_word_counts, words.WORD_COUNT_SQL),
    (phrases.phrase_entry_count, phrases.COUNT_ENTRIES_SQL),
    (phrases.phrase_lengths, phrases.PHRASE_LENGTH_SQL),
    (phrases.phrase_histogram, phrases.PHRASE_LENGTH_HISTOGRAM_SQL),
    (phrases.phrase_histogram_report, phrases.HISTOGRAM_REPORT_SQL),
    (phrases.phrase_histogram_lines, phrases.HISTOGRAM_LINES_SQL),
    (categories.page_category_counts, categories.CATEGORY_COUNT_SQL),
    (categories.page_categories_to_text, categories.CATEGORY_LINES_SQL),
    (categories.line_categories_to_text, categories.FILE_CATEGORY_LINES_SQL),
    (categories.line_categories_to_store, categories.FILE_CATEGORY_STORE_SQL),
    (categories.page_categories_to_store, categories.CATEGORY_STORE_SQL),
    (categories.categories_via_converters, categories.CONVERTED_CATEGORY_STORE_SQL),
    (categories.mixed_categories, categories.MIXED_CATEGORY_STORE_SQL),
    (categories.government_categories, categories.GOVERNMENT_CATEGORY_STORE_SQL),
    (categories.category_stats_export, categories.CATEGORY_DUMP_SQL),
    (categories.segment_category_counts, categories.SEGMENT_CATEGORY_COUNT_SQL),
    (categories.upper_category_store, categories.UPPER_CATEGORY_STORE_SQL),
    (categories.access_sums, categories.ACCESS_SUM_SQL),
    (categories.pages_per_host, categories.PAGES_PER_HOST_SQL),
    (categories.access_sum_by_host, categories.ACCESS_SUM_BY_HOST_SQL),
    (stores.page_entries, stores.KV_SCAN_SQL),
    (stores.page_entries_in_segments, stores.KV_SCAN_SEGMENTS_SQL),
    (stores.key_last_writes, stores.LAST_WRITE_WINS_SQL),
    (stores.upsert_write_log, stores.KV_UPSERT_SQL),
    (stores.final_attempt_writes, stores.COMMITTED_WRITES_SQL),
    (stores.key_sums, stores.REDUCE_BY_KEY_SQL),
    (stores.copy_page_store, stores.TABLE_COPY_SQL),
    (stores.copy_page_segments, stores.SEGMENT_COPY_SQL),
    (stores.dump_page_store, stores.KV_DUMP_SQL),
    (stores.clear_page_store, stores.KV_CLEAR_SQL),
    (stores.tally_to_text, stores.TSV_PAIRS_SQL),
    (stores.tally_round_trip, stores.TSV_ROUND_TRIP_SQL),
    (stores.tsv_pairs, stores.READ_TSV_PAIRS_SQL),
    (stores.sorted_tally, stores.SORT_BY_KEY_SQL),
    (stores.segment_census, stores.ENTRIES_PER_SEGMENT_SQL),
    (stores.load_numbered_phrase_lines, stores.LOAD_NUMBERED_LINES_SQL),
    (stores.reload_cleared_phrase_store, stores.RELOAD_AFTER_CLEAR_SQL),
    (pages.pages_as_lines, pages.CONVERT_ON_READ_SQL),
    (pages.popular_pages, pages.NAMED_FILTER_SQL),
    (pages.government_pages, pages.FILTER_HOST_SUFFIX_SQL),
    (pages.page_categories, pages.PROJECT_VALUE_SQL),
    (pages.mixed_fields, pages.DISPATCH_BY_TYPE_SQL),
    (pages.page_hosts, pages.URL_HOST_SQL),
    (pages.page_lines_of_records, pages.TO_DELIMITED_LINE_SQL),
    (pages.page_line_fields, pages.DELIMITED_FIELD_SQL),
    (pages.page_text_lines, pages.TEXT_SCAN_SQL),
    (pages.quarantined_page_lines, pages.PAGE_LINES_QUARANTINE_SQL),
    (pages.quarantined_tsv_lines, pages.TSV_LINES_QUARANTINE_SQL),
    (pages.refreshed_page_store, pages.PAGE_REFRESH_SQL),
    (pages.government_pages_to_text, pages.FILTERED_SCAN_SQL),
    (runs.latest_run_totals, runs.LATEST_RUN_TOTALS_SQL),
    (runs.merge_part_files, runs.MERGED_COUNTS_SQL),
    (runs.value_history, runs.VALUE_HISTORY_SQL),
    (runs.result_store_audit, runs.STORE_AUDIT_SQL),
    (runs.phrase_search_index, runs.SEARCH_INDEX_SQL),
    (runs.failed_run_rollback, runs.ROLLED_BACK_SQL),
    (pages.merged_page_store, pages.MERGED_PAGES_SQL),
    (phrases.phrase_collocations, phrases.COLLOCATIONS_SQL),
]


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, _duck(d)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir, con = folder
    got = bag(job(spark, data_dir).collect())
    want = bag(con.execute(sql).fetchall())
    assert got == want
