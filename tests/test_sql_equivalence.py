"""Every job with an equivalent SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from kestrel.plans import features_sql as FS
from kestrel.plans import follow_jobs as FJ
from kestrel.plans import follow_sql as FQ
from kestrel.plans import ledger_reports as LJ
from kestrel.plans import ledger_reports_sql as LQ
from kestrel.plans import quote_jobs as QJ
from kestrel.plans import text_jobs as TJ
from kestrel.plans import text_sql as TQ
from kestrel.plans import transfer_jobs as XJ
from kestrel.plans import transfer_sql as XQ

BATCH = [
    (QJ.quote_rows_validated, FS.QUOTE_ROWS_VALIDATED_SQL),
    (QJ.customer_features_train, FS.CUSTOMER_FEATURES_TRAIN_SQL),
    (QJ.customer_features_test, FS.CUSTOMER_FEATURES_TEST_SQL),
    (QJ.feature_file_lines, FS.FEATURE_FILE_LINES_SQL),
    (QJ.quote_log_counts, FS.QUOTE_LOG_COUNTS_SQL),
    (QJ.quote_row_codes, FS.QUOTE_ROW_CODES_SQL),
    (QJ.customer_quote_cost_stats, FS.CUSTOMER_QUOTE_COST_STATS_SQL),
    (QJ.customer_cost_extreme_policies, FS.CUSTOMER_COST_EXTREME_POLICIES_SQL),
    (QJ.customer_boundary_policies, FS.CUSTOMER_BOUNDARY_POLICIES_SQL),
    (QJ.customer_purchase_outcome, FS.CUSTOMER_PURCHASE_OUTCOME_SQL),
    (QJ.customer_quote_days, FS.CUSTOMER_QUOTE_DAYS_SQL),
    (QJ.customer_latest_attributes, FS.CUSTOMER_LATEST_ATTRIBUTES_SQL),
    (QJ.customer_constancy_flags, FS.CUSTOMER_CONSTANCY_FLAGS_SQL),
    (QJ.customer_how_long, FS.CUSTOMER_HOW_LONG_SQL),
    (QJ.customer_how_prev_policy, FS.CUSTOMER_HOW_PREV_POLICY_SQL),
    (QJ.customer_step_walks_numeric, FS.CUSTOMER_STEP_WALKS_NUMERIC_SQL),
    (QJ.purchased_policy_counts, FS.PURCHASED_POLICY_COUNTS_SQL),
    (QJ.customer_step_gaps, FS.CUSTOMER_STEP_GAPS_SQL),
    (QJ.first_purchase_records, FS.FIRST_PURCHASE_RECORDS_SQL),
    (QJ.last_quote_records, FS.LAST_QUOTE_RECORDS_SQL),
    (XJ.accounts_resolved, XQ.ACCOUNTS_RESOLVED_SQL),
    (XJ.accounts_at_bank, XQ.ACCOUNTS_AT_BANK_SQL),
    (XJ.accounts_scaled_ids, XQ.ACCOUNTS_SCALED_IDS_SQL),
    (XJ.transfer_graph_vertices, XQ.TRANSFER_GRAPH_VERTICES_SQL),
    (XJ.transfer_graph_size, XQ.TRANSFER_GRAPH_SIZE_SQL),
    (XJ.transfers_src_above_dst, XQ.TRANSFERS_SRC_ABOVE_DST_SQL),
    (XJ.large_transfers, XQ.LARGE_TRANSFERS_SQL),
    (XJ.transfer_in_degrees, XQ.TRANSFER_IN_DEGREES_SQL),
    (XJ.transfer_out_degrees, XQ.TRANSFER_OUT_DEGREES_SQL),
    (XJ.transfer_edges_partitioned, XQ.TRANSFER_EDGES_PARTITIONED_SQL),
    (XJ.transfer_summary, XQ.TRANSFER_SUMMARY_SQL),
    (XJ.transfer_triplets, XQ.TRANSFER_TRIPLETS_SQL),
    (XJ.transfers_same_bank_flag, XQ.TRANSFERS_SAME_BANK_FLAG_SQL),
    (XJ.transfer_triplet_texts_short, XQ.TRANSFER_TRIPLET_TEXTS_SHORT_SQL),
    (XJ.transfer_triplet_texts_full, XQ.TRANSFER_TRIPLET_TEXTS_FULL_SQL),
    (XJ.transfer_statements, XQ.TRANSFER_STATEMENTS_SQL),
    (XJ.bank_to_bank_flows, XQ.BANK_TO_BANK_FLOWS_SQL),
    (XJ.account_activity, XQ.ACCOUNT_ACTIVITY_SQL),
    (XJ.transfers_to_unknown_accounts, XQ.TRANSFERS_TO_UNKNOWN_ACCOUNTS_SQL),
    (XJ.daily_transfer_totals, XQ.DAILY_TRANSFER_TOTALS_SQL),
    (XJ.transfers_validated, XQ.TRANSFERS_VALIDATED_SQL),
    (XJ.bank_net_flows, XQ.BANK_NET_FLOWS_SQL),
    (LJ.transfer_circulation_groups, LQ.TRANSFER_CIRCULATION_GROUPS_SQL),
    (LJ.account_holding_times, LQ.ACCOUNT_HOLDING_TIMES_SQL),
    (LJ.account_daily_balances, LQ.ACCOUNT_DAILY_BALANCES_SQL),
    (LJ.unusual_transfers, LQ.UNUSUAL_TRANSFERS_SQL),
    (LJ.account_conflicts, LQ.ACCOUNT_CONFLICTS_SQL),
    (FJ.follow_triangle_counts, FQ.FOLLOW_TRIANGLE_COUNTS_SQL),
    (FJ.follow_recommendations, FQ.FOLLOW_RECOMMENDATIONS_SQL),
    (FJ.follow_reciprocal_pairs, FQ.FOLLOW_RECIPROCAL_PAIRS_SQL),
    (FJ.user_attribute_lists, FQ.USER_ATTRIBUTE_LISTS_SQL),
    (FJ.follow_graph_with_attributes, FQ.FOLLOW_GRAPH_WITH_ATTRIBUTES_SQL),
    (FJ.named_user_subgraph, FQ.NAMED_USER_SUBGRAPH_SQL),
    (FJ.follow_vertex_ids, FQ.FOLLOW_VERTEX_IDS_SQL),
    (FJ.follow_dangling_users, FQ.FOLLOW_DANGLING_USERS_SQL),
    (FJ.follow_transition_weights, FQ.FOLLOW_TRANSITION_WEIGHTS_SQL),
    (FJ.follow_incoming_weight, FQ.FOLLOW_INCOMING_WEIGHT_SQL),
    (FJ.link_edges_parsed, FQ.LINK_EDGES_PARSED_SQL),
    (FJ.link_adjacency_lists, FQ.LINK_ADJACENCY_LISTS_SQL),
    (QJ.option_switches_at_purchase, FS.OPTION_SWITCHES_AT_PURCHASE_SQL),
    (QJ.option_price_effects, FS.OPTION_PRICE_EFFECTS_SQL),
    (QJ.quote_log_drift, FS.QUOTE_LOG_DRIFT_SQL),
    (TJ.document_keywords, TQ.DOCUMENT_KEYWORDS_SQL),
    (TJ.line_tokens, TQ.LINE_TOKENS_SQL),
    (TJ.word_counts, TQ.WORD_COUNT_FILE_SQL),
    (TJ.word_count_lines, TQ.WORD_COUNT_LINES_SQL),
    (TJ.total_word_tokens, TQ.TOTAL_WORD_TOKENS_SQL),
    (TJ.lines_containing_counts, TQ.LINES_CONTAINING_COUNTS_SQL),
]


def _folders(data_root, names):
    return [os.path.join(data_root, n) for n in names if os.path.isdir(os.path.join(data_root, n))]


def _check(spark, folder, job, sql):
    df = job(spark, folder)
    cols, want = duckdb_rows(folder, sql)
    assert list(df.columns) == cols
    assert_same_rows([tuple(r) for r in df.collect()], want, label=job.__name__)


@pytest.mark.parametrize("job,sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
def test_batch_jobs(spark, data_root, job, sql):
    for folder in _folders(data_root, ["sf0.001", "odd"]):
        _check(spark, folder, job, sql)
