"""Test that optimizations limit shuffle count and size for large tables without changing results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from claimloom.functions.codes import clinical_category, condition_code
from claimloom.functions.text import compact_binary_key
from claimloom.jobs import upserts
from claimloom.operators import dedupe, sieve, similarity, sizing
from claimloom.plans import diagnoses
from claimloom.plans.model import ClaimsModel
from claimloom.quality.expectations import Expectation, evaluate_expectations
from claimloom.quality.reconciliation import compare_claim_counts
from claimloom.session import get_shuffle_partitions
from claimloom.sources.parquet import SPLIT_SIZE_CONF_KEY, SPLIT_SIZE
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe
from claimloom.streaming.live_marts import stream_leakage_flags
from tests.support.compare import assert_same_rows
from tests.support.folders import sql, write_tables
from tests.support.made_up import make_claim, make_code_tables, make_delivery


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_downstream_exchanges(plan, node_text):
    """Return the number of downstream exchanges for each plan line that contains `node_text`."""
    counts, ancestors = [], []
    for line in filter(str.strip, plan.splitlines()):
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < depth]
        if node_text in line:
            counts.append(sum("Exchange" in text for _, text in ancestors))
        ancestors.append((depth, line))
    return counts


@pytest.fixture
def writes_of(monkeypatch):
    """Capture the physical plan of each Parquet write and return a function to look them up by table."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path, **options):
        plans.append((path, get_executed_plan(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return lambda table: [plan for path, plan in plans if f"/{table}/" in path]


@pytest.fixture
def corrected_dir(tmp_path):
    """Write synthetic claims for one beneficiary and a delivery that corrects one of them."""
    lines = ["DESYNPUF_ID,CLM_ID,CLM_THRU_DT,ICD9_DGNS_CD_1", "P,7,20090301,100"]
    tables = make_code_tables({"100": "7"}) | {
        "claims_carrier": [
            make_claim("P", str(claim_id), "20090101", "100") for claim_id in range(40)
        ],
        "claim_file_lines": make_delivery(1, "claims_carrier", lines),
    }
    return write_tables(tmp_path / "in", tables)


@pytest.mark.parametrize(
    ("word_bits", "most_passing"), [(sieve.WORD_BITS, 101), (1, 1001)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, most_passing
):
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    keys = [(None,), *((str(number),) for number in range(1000))]
    df, keys_df = (
        create_local_dataframe(spark, rows, "id string") for rows in (keys, keys[:101])
    )
    candidates, unmatched = (
        part_df.collect()
        for part_df in sieve.split_by_possible_match(df, keys_df, ["id"])
    )
    assert set(keys[:101]) <= set(candidates) and len(candidates) <= most_passing
    assert len(candidates + unmatched) == len(keys) and set(
        candidates + unmatched
    ) == set(keys)


def test_binary_keys_are_compact_and_do_not_collide(spark):
    texts = ["ab" * 16, None, "AB" * 16, "61", "a", "0a", "", "é"]
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    encoded_keys = [
        row[0] for row in df.select(F.hex(compact_binary_key(F.col("text")))).collect()
    ]
    assert encoded_keys[:2] == ["FF" + "AB" * 16, None]
    assert len(set(encoded_keys)) == len(texts)


@pytest.mark.parametrize("size", [20, 600])
def test_similarity_join_prunes_false_positives_before_exact_comparison(
    spark, monkeypatch, size
):
    overlap = size * 7 // 10
    sets = {
        n: [*range(overlap), *range(n * size + overlap, (n + 1) * size)]
        for n in range(30)
    }
    sets[30] = sets[0][: size * 4 // 5]
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    compared_pairs = []
    original_confirm = similarity._confirm

    def capture_candidates(candidates_df, *args):
        compared_pairs.extend(candidates_df.filter("id_b != 30").collect())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(similarity, "_confirm", capture_candidates)
    pairs_df = similarity.find_similar_sets(
        create_local_dataframe(spark, members, "id int, item int"), 0.8
    )
    assert pairs_df.collect() == [(0, 30, size * 4 // 5, 0.8)]
    assert not compared_pairs


def test_hot_key_is_deduplicated_to_its_max_row(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "if(id < 4, string(id % 2), NULL) AS key", "id"
    )
    deduplicated_df = dedupe.deduplicate_hot_keys(skewed_df, ["key"], ["id"])
    assert sorted(row.id for row in deduplicated_df.collect()) == [0, 1, 2, 3, 99_999]


@pytest.mark.usefixtures("nothing_is_small")
def test_stored_rows_are_prefiltered_before_joining_large_key_set(spark):
    table = upserts.by_beneficiary(TableStore(spark), "a/people")
    beneficiaries_df = table.replace(
        spark.range(100).selectExpr("string(id) AS beneficiary_id", "id")
    )
    matched_df = upserts.read_rows_matching_keys(
        table, beneficiaries_df.filter("id < 3"), ["id"]
    )
    exchange_counts = count_downstream_exchanges(
        get_executed_plan(matched_df), "BroadcastHashJoin [_word"
    )
    assert exchange_counts and min(exchange_counts) > 0
    assert sorted(matched_df.collect()) == [("0", 0), ("1", 1), ("2", 2)]


def test_upserts_do_not_shuffle_unchanged_rows_until_compaction(
    spark, writes_of, monkeypatch
):
    monkeypatch.setattr("claimloom.sources.store.MAX_REWRITES_IN_PLACE", 2)
    table = upserts.by_beneficiary(TableStore(spark), "a/visits")
    for visit_id in range(4):
        visit_df = create_local_dataframe(
            spark, [("P", visit_id)], "beneficiary_id string, id int"
        )
        table.upsert(visit_df, visit_df.columns)
    skipped_shuffle = [
        0 in count_downstream_exchanges(plan, "FileScan")
        for plan in writes_of("visits")[1:]
    ]
    assert skipped_shuffle == [True, True, False]
    assert len(table.read().inputFiles()) == 1
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


@pytest.fixture(scope="module")
def stored_model(spark, dirty_dir):
    """Return a model with materialized claims and facts."""
    model = ClaimsModel.read(spark, dirty_dir)
    return model.keep("staged_claims", "code_lookup").keep("core_facts")


def test_facts_are_built_from_stored_claims_without_shuffle(spark, corrected_dir):
    model = ClaimsModel.read(spark, corrected_dir).keep("staged_claims", "code_lookup")
    assert 0 in count_downstream_exchanges(
        get_executed_plan(model.core_facts), "FileScan"
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_facts_from_stored_claims_flag_one_row_per_group(
    request, spark, dirty_dir, is_large
):
    group_keys_by_flag = {
        "opens_condition": condition_code(),
        "opens_category": clinical_category(),
        "opens_claim": F.col("beneficiary_id"),
    }
    expected_df = materialize(
        ClaimsModel.read(spark, dirty_dir).core_facts.drop(*group_keys_by_flag)
    )
    model = ClaimsModel.read(spark, dirty_dir).keep("staged_claims", "code_lookup")
    if is_large:
        request.getfixturevalue("nothing_is_small")
    facts_df = materialize(model.core_facts)
    assert_same_rows(facts_df.drop(*group_keys_by_flag), expected_df)
    for flag, group_key in group_keys_by_flag.items():
        counts_df = facts_df.groupBy("claim_pk", group_key).agg(
            F.count_if(flag).alias("marked")
        )
        assert {row.marked for row in counts_df.collect()} == {1}


def test_category_summary_avoids_shuffle_by_category_and_beneficiary(
    stored_model, dirty_dir
):
    summary_df = stored_model.diagnosis_category_summary
    assert not re.search(
        r"hashpartitioning\(ccsr_category#\d+, beneficiary_id",
        get_executed_plan(summary_df),
    )
    assert_same_rows(
        summary_df, sql(dirty_dir, "SELECT * FROM diagnosis_category_summary")
    )


def test_stored_claims_are_sorted_by_beneficiary_within_files(spark, stored_model):
    for file in stored_model.staged_claims.inputFiles():
        ids = [row.beneficiary_id or "" for row in spark.read.parquet(file).collect()]
        assert ids == sorted(ids)


def test_claims_are_counted_by_compact_keys(stored_model, dirty_dir):
    counts_df = compare_claim_counts(stored_model)
    assert "hashpartitioning(claim_pk" not in get_executed_plan(counts_df)
    assert_same_rows(
        counts_df, sql(dirty_dir, "SELECT * FROM check_claim_count_growth")
    )


@pytest.mark.parametrize("large_stored", [[], ["rows"]])
def test_uniqueness_check_is_exact_with_compact_keys(spark, large_stored):
    keys = [(key,) for key in ("ab", "ab", "AB", "61", "a", "0a", "", "", None, None)]
    df = materialize(create_local_dataframe(spark, keys, "key string"))
    report_df = evaluate_expectations(
        {"rows": df}, {"rows": [Expectation("unique", "key")]}, large_stored
    )
    assert ("xxhash64" in get_executed_plan(report_df)) == bool(large_stored)
    assert "unhex" in get_executed_plan(report_df)
    assert report_df.select("rows_checked", "failures").collect() == [(10, 2)]


def test_profiles_read_zstd_facts_and_shuffle_once(stored_model, dirty_dir):
    profiles_df = stored_model.beneficiary_conditions
    assert count_downstream_exchanges(get_executed_plan(profiles_df), "FileScan") == [1]
    assert all(file.endswith(".zstd.parquet") for file in profiles_df.inputFiles())
    assert_same_rows(
        profiles_df, sql(dirty_dir, "SELECT * FROM beneficiary_conditions")
    )


def test_stored_leakage_candidates_omit_derivable_claim_keys(
    spark, dirty_dir, tmp_path
):
    worklist_df = stream_leakage_flags(spark, dirty_dir, str(tmp_path))
    assert_same_rows(worklist_df, sql(dirty_dir, "SELECT * FROM stream_leakage_flags"))
    candidates_df = TableStore(spark, tmp_path).read("leakage_flags/candidates")
    null_key_df = candidates_df.filter("claim_pk IS NULL")
    assert {row.claim_type for row in null_key_df.collect()} == {"carrier"}


@pytest.mark.usefixtures("nothing_is_small")
def test_leakage_flag_hash_key_is_computed_after_last_shuffle(spark, corrected_dir):
    flags_df = ClaimsModel.read(spark, corrected_dir).revenue_leakage_flags
    assert 0 in count_downstream_exchanges(get_executed_plan(flags_df), "md5(")
    assert_same_rows(
        flags_df, sql(corrected_dir, "SELECT * FROM revenue_leakage_flags")
    )


@pytest.mark.parametrize(
    ("megabytes", "tasks"), [(600, 150), (2000, 200), (32_000, 2000)]
)
def test_only_large_sorts_exceed_shuffle_bypass_threshold(
    spark, monkeypatch, megabytes, tasks
):
    monkeypatch.setattr(sizing, "file_size", lambda *_: megabytes * 2**20)
    assert (
        sizing.estimate_sort_partitions(materialize(spark.range(1, numPartitions=1)))
        == tasks
    )


def test_staged_claim_range_partitions_scale_with_input_size(
    spark, dirty_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "SORTED_BYTES_PER_TASK", 1024, raising=False)
    model = ClaimsModel.read(spark, dirty_dir)
    staged_df = model.to_store("staged_claims")
    (num_partitions,) = re.findall(
        r"rangepartitioning\(.*, (\d+)\)", get_executed_plan(staged_df)
    )
    assert (
        int(num_partitions)
        == sizing.estimate_sort_partitions(model.raw_claims)
        > get_shuffle_partitions(spark)
    )
    assert_same_rows(staged_df, model.staged_claims)


@pytest.mark.usefixtures("nothing_is_small")
def test_claim_history_join_partitions_scale_with_input_size(
    spark, dirty_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "SORTED_BYTES_PER_TASK", 1024, raising=False)
    flags_df = ClaimsModel.read(spark, dirty_dir).revenue_leakage_flags
    shuffle_pattern = r"hashpartitioning\(beneficiary_id#\d+, _shard#\d+L, (\d+)\)"
    claim_partitions, history_partitions = map(
        int, re.findall(shuffle_pattern, get_executed_plan(flags_df))
    )
    assert claim_partitions == history_partitions > get_shuffle_partitions(spark)
    assert_same_rows(flags_df, sql(dirty_dir, "SELECT * FROM revenue_leakage_flags"))


def test_collect_set_per_beneficiary_uses_small_input_splits(
    spark, stored_model, monkeypatch
):
    split_sizes = []
    original_write = DataFrameWriter.parquet

    def capture_split_size(writer, path, **options):
        if "collect_set" in get_executed_plan(writer._df):
            split_sizes.append(spark.conf.get(SPLIT_SIZE_CONF_KEY))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_split_size)
    assert (
        stored_model.high_cost_conditions.columns
        and stored_model.revenue_leakage_flags.columns
    )
    assert split_sizes == [SPLIT_SIZE] * 2


def test_beneficiary_is_counted_once_per_reported_category(spark):
    # Synthetic facts with a duplicate, nulls, and a category equal to the fallback value.
    pairs = [
        ("P", "A"),
        ("P", "A"),
        ("P", None),
        ("P", "UNMAPPED"),
        ("Q", ""),
        (None, None),
    ]
    facts_df = create_local_dataframe(
        spark, pairs, "beneficiary_id string, ccsr_category_1 string"
    ).selectExpr(
        "*",
        "'7' AS cms_hcc_v28",
        *(f"true AS {flag}" for flag in ("opens_claim", *diagnoses.MATCH_FLAGS)),
    )
    members_df = diagnoses.get_category_members(diagnoses.beneficiary_totals(facts_df))
    expected = [("P", "A"), ("P", "UNMAPPED"), ("Q", ""), (None, "UNMAPPED")]
    assert sorted(members_df.collect(), key=str) == expected


def test_only_unmodified_projection_resolves_to_core_facts(stored_model):
    projection_df = stored_model.claim_diagnoses
    assert stored_model.table_behind(projection_df) is stored_model.core_facts
    for modified_df in (
        projection_df.filter("claim_id = '1'"),
        projection_df.withColumn("claim_pk", F.lit(None)),
    ):
        assert stored_model.table_behind(modified_df) is modified_df
