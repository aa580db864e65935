"""Diagnosis facts: one row per claim and non-blank diagnosis column, with categories and cost."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import (
    UNMAPPED,
    bare_code,
    clean_code,
    clinical_category,
    condition_code,
)
from claimloom.functions.numbers import MONEY, equal_share, rounded_ratio, total
from claimloom.functions.text import sorted_array_join
from claimloom.operators.joins import lookup_array_elements, lookup_join, union_all
from claimloom.plans.staging import (
    CLAIM_KEY,
    CURRENT_MODEL,
    claim_hash,
    split_by_key_uniqueness,
)
from claimloom.sources.schemas import DIAGNOSIS_COLUMNS
from claimloom.sources.scratch import materialize

_INHERITED_CLAIM_COLUMNS = (
    "claim_pk",
    "beneficiary_id",
    "claim_id",
    "claim_type",
    "claim_from_date",
    "claim_thru_date",
    "claim_payment_amount",
)

# Output columns of :func:`diagnosis_rows`.
ROW_COLUMNS = (
    *_INHERITED_CLAIM_COLUMNS,
    "diagnosis_position",
    "diagnosis_code",
    "icd9_code",
)

# Columns added by :func:`with_allocated_cost`.
SHARE_COLUMNS = ("diagnosis_count_in_claim", "allocated_claim_cost")

# Fact columns published for cost analysis.
COST_COLUMNS = (
    "claim_pk",
    "claim_id",
    "beneficiary_id",
    "claim_type",
    "claim_from_date",
    "claim_thru_date",
    "diagnosis_position",
    "diagnosis_code",
    "mapped_icd10_code",
    "has_ccsr_match",
    "has_hcc_match",
    "ccsr_category_1",
    CURRENT_MODEL,
    "claim_payment_amount",
    *SHARE_COLUMNS,
)

MATCH_FLAGS = ("has_icd9_to_icd10_map", "has_ccsr_match", "has_hcc_match")


def diagnosis_count() -> Column:
    """Count the non-blank diagnosis columns of a combined claim."""
    return F.expr(
        " + ".join(f"if(trim({name}) != '', 1L, 0L)" for name in DIAGNOSIS_COLUMNS)
    )


def first_position() -> Column:
    """Return a combined claim's first non-blank ``diagnosis_position``, or null if it has none."""
    cases = (
        f"WHEN trim({name}) != '' THEN '{name.upper()}'" for name in DIAGNOSIS_COLUMNS
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def look_up_diagnoses(
    claims: DataFrame, lookup: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Look up all of a claim's diagnoses without exploding them into rows.

    Args:
        claims: staged claims. Claims without a diagnosis are filtered out.
        lookup: a materialized table with two columns: an ICD-9 code and its value.
        extra_cols: claim columns to keep in addition to the claim key.

    Returns:
        One row per claim, with its ``diagnosis_rows`` count and matched values in ``found``.
    """
    non_blank_sql = (
        f"filter(array({', '.join(DIAGNOSIS_COLUMNS)}), cell -> trim(cell) != '')"
    )
    claim_codes = (
        claims.filter(F.isnotnull(first_position()))
        .withColumn("found", F.transform(F.expr(non_blank_sql), bare_code))
        .selectExpr(
            *CLAIM_KEY, *extra_cols, "bigint(size(found)) AS diagnosis_rows", "found"
        )
    )
    max_length = len(DIAGNOSIS_COLUMNS)
    return lookup_array_elements(
        claim_codes, "found", lookup, max_length=max_length, row_key=CLAIM_KEY
    )


def with_allocated_cost(claims: DataFrame) -> DataFrame:
    """Add each staged claim's cost per diagnosis, allocating the payment equally.

    Diagnosis counts are summed across claims with the same ``claim_pk``. Counting before the
    explode shuffles claims instead of diagnoses, and only claims that may have a duplicate key.
    """
    return union_all(subset for subset, _ in _split_and_allocate_cost(claims))


def diagnosis_rows(claims: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Explode typed claims into one row per non-blank diagnosis, also keeping ``extra_cols``.

    Unlike ``unpivot``, a generator preserves the claims' partitioning, so grouping the rows by
    claim again needs no shuffle.
    """
    explode_sql = f"posexplode(array({', '.join(DIAGNOSIS_COLUMNS)})) AS (place, cell)"
    positions = ", ".join(f"'{name.upper()}'" for name in DIAGNOSIS_COLUMNS)
    derived_cols = {
        "diagnosis_position": F.expr(f"array({positions})[place]"),
        "diagnosis_code": clean_code("cell"),
        "icd9_code": bare_code("cell"),
    }
    # Most values are empty, so run the cheaper comparison before trimming.
    exploded = claims.selectExpr(
        *_INHERITED_CLAIM_COLUMNS, *extra_cols, explode_sql
    ).filter("cell != '' AND trim(cell) != ''")
    return exploded.withColumns(derived_cols).drop("place", "cell")


def classify_diagnoses(diagnoses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join the lookup on ``icd9_code``. Unmatched rows get false match flags."""
    joined = lookup_join(diagnoses, lookup, ["icd9_code"], spread_by=CLAIM_KEY)
    return joined.selectExpr(*diagnoses.columns, *lookup_select_exprs(lookup))


def lookup_select_exprs(lookup: DataFrame) -> list[str]:
    """Return SQL expressions for the columns added by a left join to the lookup."""
    value_cols = (name for name in lookup.columns if name != "icd9_code")
    return [
        f"{name} IS NOT NULL AS {name}" if name in MATCH_FLAGS else name
        for name in value_cols
    ]


def diagnosis_facts(
    claims: DataFrame, lookup: DataFrame, rebalance_by: Sequence[str] = ()
) -> DataFrame:
    """Build one fact row per diagnosis of the staged claims, with codes, categories and cost.

    If ``rebalance_by`` is given, claims are rebalanced on those columns before being exploded.
    """
    allocated = with_allocated_cost(claims)
    if rebalance_by:
        rebalanced = allocated.drop("claim_pk").hint("rebalance", *rebalance_by)
        allocated = rebalanced.withColumn("claim_pk", claim_hash())
    return classify_diagnoses(diagnosis_rows(allocated, SHARE_COLUMNS), lookup)


def transform_facts_per_claim(
    claims: DataFrame,
    lookup: DataFrame,
    transform: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply a transform that compares the diagnosis facts within each ``claim_pk``.

    ``transform`` receives the facts and their key columns. The facts are already partitioned by
    those columns, so windows over them need no shuffle. Claims coming directly from staging already
    have this partitioning; materialized claims are shuffled once, before being exploded.
    """
    return union_all(
        transform(
            classify_diagnoses(
                diagnosis_rows(subset.repartition(*key), SHARE_COLUMNS), lookup
            ),
            key,
        )
        for subset, key in _split_and_allocate_cost(claims)
    )


def build_facts_with_distinct_flags(
    claims: DataFrame, lookup: DataFrame, **flag_groups: Iterable[Column]
) -> DataFrame:
    """Build facts with a flag per named grouping, true on one row per ``claim_pk`` and group.

    Counting a flag gives an exact distinct claim count. The flags are computed within existing
    partitions, whereas ``count_distinct`` would shuffle nearly every row.
    """

    def add_flags(facts: DataFrame, key: Sequence[str]) -> DataFrame:
        def is_first(groups: Iterable[Column]) -> Column:
            window = Window.partitionBy(*key, *groups).orderBy("beneficiary_id")
            return F.row_number().over(window) == 1

        return facts.withColumns(
            {name: is_first(groups) for name, groups in flag_groups.items()}
        )

    return transform_facts_per_claim(claims, lookup, add_flags)


def core_facts(
    claims: DataFrame, lookup: DataFrame, only_flag: str | None = None
) -> DataFrame:
    """Build the warehouse's diagnosis facts: codes, categories, cost and distinct flags.

    All distinct flags are included unless ``only_flag`` selects one.
    """
    flag_groups = {
        "opens_condition": [condition_code()],
        "opens_category": [clinical_category()],
        "opens_claim": [F.col("beneficiary_id")],
    }
    if only_flag:
        flag_groups = {only_flag: flag_groups[only_flag]}
    columns = dict.fromkeys((*ROW_COLUMNS, *COST_COLUMNS, *MATCH_FLAGS, *flag_groups))
    return build_facts_with_distinct_flags(claims, lookup, **flag_groups).selectExpr(
        *columns
    )


def build_core_facts_low_shuffle(claims: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build :func:`core_facts` from materialized claims, shuffling only possible duplicate keys.

    For claims with a unique key, the diagnosis groups are collected into arrays before the explode.
    Each row then uses those arrays to determine whether it is the first in its group.
    """
    shared_key_claims, _ = split_by_key_uniqueness(claims)
    shared_key_facts = core_facts(shared_key_claims, lookup)
    _, (unique_key_claims, _) = _split_and_allocate_cost(claims)
    extra_cols = (*SHARE_COLUMNS, "positions", "conditions", "categories")
    facts = classify_diagnoses(
        diagnosis_rows(_with_diagnosis_arrays(unique_key_claims, lookup), extra_cols),
        lookup,
    )

    def is_first(array_col: str, group: Column) -> Column:
        first_position = F.array_position(array_col, group).cast("int")
        return F.get("positions", first_position - 1) == F.col("diagnosis_position")

    distinct_flags = {
        "opens_condition": is_first("conditions", condition_code()),
        "opens_category": is_first("categories", clinical_category()),
        "opens_claim": F.get("positions", 0) == F.col("diagnosis_position"),
    }
    return (
        facts.withColumns(distinct_flags)
        .select(shared_key_facts.columns)
        .union(shared_key_facts)
    )


def code_totals(facts: DataFrame) -> DataFrame:
    """Aggregate :func:`core_facts` by claim type, reported code and clinical category.

    Returns ``rows``, ``cost`` and a count of true values for each condition, category and match flag.
    """
    groups = {"diagnosis_code": condition_code(), "ccsr_category": clinical_category()}
    predicates = {
        flag: flag for flag in ("opens_condition", "opens_category", *MATCH_FLAGS)
    }
    return (
        facts.withColumns(groups)
        .groupBy("claim_type", *groups)
        .agg(*_fact_aggregates(predicates))
    )


def beneficiary_totals(facts: DataFrame) -> DataFrame:
    """Aggregate :func:`core_facts` by beneficiary into counts and category arrays.

    Each task shuffles one row per beneficiary, and the code tables bound the category set sizes.
    """
    return facts.groupBy("beneficiary_id").agg(
        F.count_if("opens_claim").alias("total_claims"),
        F.count("*").alias("total_diagnosis_rows"),
        F.count_if("has_ccsr_match").alias("matched_ccsr_rows"),
        F.count_if("has_hcc_match").alias("matched_hcc_rows"),
        F.collect_set("ccsr_category_1").alias("ccsr_categories"),
        F.collect_set(CURRENT_MODEL).alias("hcc_categories"),
        F.bool_or(F.isnull("ccsr_category_1")).alias("has_unmapped"),
    )


def get_category_members(totals: DataFrame) -> DataFrame:
    """Explode :func:`beneficiary_totals` into one row per beneficiary and ``ccsr_category``."""
    with_unmapped = F.array_union("ccsr_categories", F.array(F.lit(UNMAPPED)))
    categories = F.when(F.col("has_unmapped"), with_unmapped).otherwise(
        F.col("ccsr_categories")
    )
    return totals.select("beneficiary_id", F.explode(categories).alias("ccsr_category"))


def summarise_facts(
    facts: DataFrame,
    groups: Mapping[str, Column],
    distinct_flag: str,
    *,
    totals: DataFrame | None = None,
    members: DataFrame | None = None,
    **flags: str,
) -> DataFrame:
    """Aggregate facts by group: rows, distinct beneficiaries and claims, cost, and rows per flag.

    ``distinct_flag`` is the grouping's flag from :func:`build_facts_with_distinct_flags`. Only one
    row per group and beneficiary is shuffled, and all counts are exact.

    If ``totals`` (the :func:`code_totals` of materialized facts) is given, the sums come from it.
    The facts are then read only for each beneficiary's set of groups, which is shuffled as one row.
    They are not read at all if ``members`` also supplies the distinct (beneficiary, group) pairs.
    """
    predicates = {"claims": distinct_flag, **flags}
    keyed_facts = facts.withColumns(groups)
    if totals is None:
        partial_aggs = keyed_facts.groupBy(*groups, "beneficiary_id").agg(
            *_fact_aggregates(predicates)
        )
    else:
        count_exprs = (f"{flag} AS {name}" for name, flag in predicates.items())
        sums = totals.selectExpr(*groups, "rows", "cost", *count_exprs)
        members = (
            _get_group_members(keyed_facts, list(groups))
            if members is None
            else members
        )
        partial_aggs = sums.unionByName(members, allowMissingColumns=True)
    return partial_aggs.groupBy(*groups).agg(
        F.expr("sum(rows) AS diagnosis_rows"),
        F.expr("count(beneficiary_id) AS beneficiaries"),
        F.expr("sum(claims) AS claims"),
        total("cost").alias("total_allocated_cost"),
        *(F.expr(f"sum({name}) AS {name}") for name in flags),
    )


def count_matches(
    diagnoses: DataFrame, keys: Sequence[Column | str], *, is_summed: bool = False
) -> DataFrame:
    """Count the classified diagnoses with an ICD-10, CCSR or HCC match in each group.

    Set ``is_summed`` if the input is already aggregated by :func:`code_totals`.
    """
    row_count, count_matched = (
        (F.sum("rows"), F.sum) if is_summed else (F.count("*"), F.count_if)
    )
    counts = diagnoses.groupBy(*keys).agg(
        row_count.alias("diagnosis_rows"),
        count_matched("has_icd9_to_icd10_map").alias("mapped_to_icd10_rows"),
        count_matched("has_ccsr_match").alias("ccsr_matched_rows"),
        count_matched("has_hcc_match").alias("hcc_matched_rows"),
    )
    map_rate = rounded_ratio("mapped_to_icd10_rows", "diagnosis_rows", 6)
    return counts.withColumn("icd9_to_icd10_map_rate", map_rate)


def compute_mapping_coverage(
    diagnoses: DataFrame, *, is_summed: bool = False
) -> DataFrame:
    """Return the counts from :func:`count_matches` and the match rates for each claim type."""
    return count_matches(diagnoses, ["claim_type"], is_summed=is_summed).withColumns(
        {
            "ccsr_match_rate": rounded_ratio("ccsr_matched_rows", "diagnosis_rows", 6),
            "hcc_match_rate": rounded_ratio("hcc_matched_rows", "diagnosis_rows", 6),
        }
    )


def build_condition_profiles(totals: DataFrame) -> DataFrame:
    """Return counts, match rates and category lists for each row of :func:`beneficiary_totals`."""
    return totals.select(
        "beneficiary_id",
        "total_claims",
        "total_diagnosis_rows",
        "matched_ccsr_rows",
        "matched_hcc_rows",
        rounded_ratio("matched_ccsr_rows", "total_diagnosis_rows", 6).alias(
            "ccsr_match_rate"
        ),
        rounded_ratio("matched_hcc_rows", "total_diagnosis_rows", 6).alias(
            "hcc_match_rate"
        ),
        sorted_array_join("ccsr_categories").alias("ccsr_categories"),
        sorted_array_join("hcc_categories").alias("hcc_categories"),
    )


def _fact_aggregates(predicates: Mapping[str, str]) -> list[Column]:
    """Return aggregate expressions for ``rows``, ``cost`` and a row count per named predicate."""
    return [
        F.expr("count(*) AS rows"),
        F.expr("sum(allocated_claim_cost) AS cost"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in predicates.items()
        ),
    ]


def _get_group_members(facts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the distinct (beneficiary, group) pairs, excluding null beneficiary ids."""
    non_null_facts = facts.filter("beneficiary_id IS NOT NULL")
    group_sets = non_null_facts.groupBy("beneficiary_id").agg(
        F.collect_set(F.struct(*groups)).alias("own")
    )
    return group_sets.select("beneficiary_id", F.inline("own"))


def _with_diagnosis_arrays(claims: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``positions``, ``conditions`` and ``categories`` arrays, one element per diagnosis."""
    entry_sql = "struct(icd9_code, mapped_icd10_code, ccsr_category_1) AS entry"
    entries = materialize(lookup.selectExpr("icd9_code", entry_sql))
    struct_exprs = (
        f"struct('{name.upper()}' AS position, {name} AS cell)"
        for name in DIAGNOSIS_COLUMNS
    )
    non_blank_sql = f"filter(array({', '.join(struct_exprs)}), each -> trim(each.cell) != '') AS filled"
    claim_codes = (
        claims.selectExpr(
            *_INHERITED_CLAIM_COLUMNS, *SHARE_COLUMNS, *DIAGNOSIS_COLUMNS, non_blank_sql
        )
        .withColumn("codes", F.transform("filled.cell", bare_code))
        .withColumn("found", F.col("codes"))
    )
    max_length = len(DIAGNOSIS_COLUMNS)
    enriched = lookup_array_elements(
        claim_codes, "found", entries, max_length=max_length, row_key=CLAIM_KEY
    )
    matches_sql = "transform(codes, code -> get(found, int(array_position(found.icd9_code, code)) - 1))"

    def to_condition(match: Column, raw_code: Column) -> Column:
        return condition_code(match["mapped_icd10_code"], clean_code(raw_code))

    def to_category(match: Column) -> Column:
        return clinical_category(match["ccsr_category_1"])

    return enriched.withColumn("matches", F.expr(matches_sql)).withColumns(
        {
            "positions": F.col("filled.position"),
            "conditions": F.zip_with("matches", "filled.cell", to_condition),
            "categories": F.transform("matches", to_category),
        }
    )


def _split_and_allocate_cost(
    claims: DataFrame,
) -> list[tuple[DataFrame, Sequence[str]]]:
    """Split claims by key uniqueness and add ``SHARE_COLUMNS``, returning (subset, key) pairs."""
    count_col, cost_col = SHARE_COLUMNS
    shared_key_claims, unique_key_claims = split_by_key_uniqueness(
        claims.withColumn(count_col, diagnosis_count())
    )
    with_key_totals = shared_key_claims.withColumn(
        count_col, F.expr(f"sum({count_col}) OVER (PARTITION BY claim_pk)")
    )
    allocated_cost = equal_share("claim_payment_amount", count_col).cast(MONEY)
    # Until the unique key flag is refined, only claims without a payment count as unique.
    # A null literal lets filters prune that branch.
    unique_key_cost = (
        allocated_cost if "is_settled" in claims.columns else F.lit(None).cast(MONEY)
    )
    # Shared-key claims come first because their tasks take longer.
    return [
        (with_key_totals.withColumn(cost_col, allocated_cost), ["claim_pk"]),
        (unique_key_claims.withColumn(cost_col, unique_key_cost), CLAIM_KEY[::-1]),
    ]
