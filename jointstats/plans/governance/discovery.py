"""Jobs that discover, classify and redact sensitive values before data is shared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from jointstats.functions.detectors import DETECTORS, Detector
from jointstats.functions.masking import mask_as_null
from jointstats.operators import scanning
from jointstats.operators.dictionaries import (
    ContextRule,
    count_mentions,
    build_dictionary,
)
from jointstats.operators.scanning import COLUMN_KEYS
from jointstats.operators.tokens import TOKEN, pseudonymize
from jointstats.operators.versions import distinct_rows
from jointstats.plans.agreement import EXCHANGE, MERCHANT, PROVIDER
from jointstats.plans.parties import DataDir, Parties, get_output_dataset
from jointstats.plans.registry import job
from jointstats.runtime import create_local_dataframe, ensure_min_parallelism
from jointstats.sharing.exchange import Exchange
from jointstats.sharing.policy import Policy
from jointstats.sources.tables import store

# Built-in terms by kind: titles and greetings, street types, and health conditions and treatments.
# The owner can extend these with a custom terms table.
COMMON_TERMS = {
    "name_cue": "dear, dr, miss, mr, mrs, ms, mx, prof",
    "street_word": "avenue, boulevard, drive, lane, road, rue, square, street, terrace",
    "health": (
        "allergy, anxiety, arthritis, asthma, blood pressure, cancer, chemotherapy, dementia, "
        "depression, diabetes, diagnosis, dialysis, disability, epilepsy, heart attack, hepatitis, "
        "hiv, insulin, leukaemia, leukemia, medication, migraine, pregnancy, pregnant, "
        "prescription, surgery, therapy, tumor, tumour, vaccination, wheelchair"
    ),
}

# Match names after a title, and addresses with the number and street type on either side of the name.
CONTEXT_RULES = (
    ContextRule("person_name", "name_cue", before="", after="C+"),
    ContextRule("street_address", "street_word", before="NC+", after=""),
    ContextRule("street_address", "street_word", before="N", after="w{0,2}C+"),
    ContextRule("street_address", "street_word", before="C+", after="N"),
    ContextRule("street_address", "street_word", before="", after="C+N"),
)

_PUBLISHED_TEXT_COLUMNS = (
    "street_address",
    "city",
    "state",
    "country",
    "traffic_source",
)
_PUBLISHED_TABLE = "screened_users"


@job
def sensitive_data_scan(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tables: Sequence[str] = ("merchant_users", "provider_users", "support_notes"),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Scan string columns for emails, card numbers, phone numbers, IP addresses and health IDs."""
    scan_results = scanning.scan_tables(
        Parties(spark, data_dir).subset(tables), detectors
    )
    return scan_results.select(
        *COLUMN_KEYS, "detector", "scanned_values", "hit_values", "findings"
    )


@job
def classify_columns(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tables: Sequence[str] = (
        "merchant_users",
        "provider_users",
        "provider_transactions",
        "support_notes",
    ),
    detectors: Sequence[Detector] = DETECTORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write labels indicating whether each string column holds personal, financial or health data."""
    scan_results = scanning.scan_tables(
        Parties(spark, data_dir).subset(tables), detectors
    )
    labels = scanning.label_columns(scan_results, detectors)
    return get_output_dataset(spark, output_dir).write("column_labels", labels)


@job
def document_sensitive_scan(
    spark: SparkSession, data_dir: DataDir, *, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Count the sensitive values that sharing the document store would leak, by source and detector."""
    documents = ensure_min_parallelism(
        Parties(spark, data_dir)["documents"].select("source", "text")
    )
    counts = scanning.count_findings(documents, "text", ["source"], detectors)
    return counts.select(
        "source",
        "detector",
        col("all_values").alias("document_count"),
        col("hit_values").alias("hit_documents"),
        "findings",
    )


@job
def sensitive_findings(
    spark: SparkSession, data_dir: DataDir, *, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Locate each sensitive value in the support notes for auditors, without exposing the value."""
    notes = Parties(spark, data_dir)["support_notes"]
    return scanning.locate_findings(notes, "note_id", "body", detectors)


@job
def redact_notes(
    spark: SparkSession, data_dir: DataDir, *, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace sensitive values in the support notes with placeholders so the notes can be shared."""
    notes = Parties(spark, data_dir)["support_notes"].select("note_id", "body")
    return scanning.redact(notes, "body", detectors).withColumnRenamed(
        "body", "redacted_body"
    )


@job
def discover_classify_protect(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    salt: str,
    detectors: Sequence[Detector] = DETECTORS,
    output_dir: str | None = None,
) -> DataFrame:
    """Scan and classify the merchant's users, then publish them with sensitive values masked.

    Columns that meet the minimum finding rate are nulled entirely; in other columns, only values
    with a finding are nulled. Returns the rows backing the protected view, as the owner sees them.
    """
    users = Parties(spark, data_dir)["merchant_users"]
    output = get_output_dataset(spark, output_dir)
    dataset = output / MERCHANT

    scan_results = scanning.scan_tables(
        {"merchant_users": users.select(*_PUBLISHED_TEXT_COLUMNS)}, detectors
    )
    scan_results = dataset.write("scan_counts", scan_results)
    sensitivity_flags = scan_results.withColumn(
        "is_sensitive", scanning.meets_min_rate("flagged_values")
    )
    sensitivity_flags = distinct_rows(sensitivity_flags, *COLUMN_KEYS, "is_sensitive")
    labels = scanning.label_columns(scan_results, detectors).join(
        sensitivity_flags, list(COLUMN_KEYS)
    )
    labels = dataset.write("column_labels", labels)
    sensitive_columns = {
        label.column_name for label in labels.where("is_sensitive").collect()
    }

    masked_columns = {
        name: (
            mask_as_null(col(name))
            if name in sensitive_columns
            else when(~scanning.has_finding(col(name), detectors), col(name))
        )
        for name in _PUBLISHED_TEXT_COLUMNS
    }
    masked_users = ensure_min_parallelism(
        users.select("email", "age", *masked_columns)
    ).withColumns(masked_columns)
    address = store(
        dataset,
        _PUBLISHED_TABLE,
        pseudonymize(masked_users, salt, ["age", *masked_columns]),
    )
    views = {_PUBLISHED_TABLE: (address, Policy(join_columns=(TOKEN,)))}
    Exchange(output / EXCHANGE).publish_views(MERCHANT, views, [PROVIDER])
    return address.read(spark)


@job
def full_catalog_scan(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tables: Sequence[str] = ("merchant_users", "support_notes", "case_notes"),
    terms_table: str | None = "sensitive_terms",
) -> DataFrame:
    """Count person names, street addresses and health terms in every string column of `tables`.

    The names and full addresses of the merchant's users are matched in any language, including
    inside other values, such as a name in an email address. Other names and addresses are matched
    by `CONTEXT_RULES`. `terms_table` extends `COMMON_TERMS` with (`term_kind`, `term`) rows.
    """
    parties = Parties(spark, data_dir)
    dictionaries = build_catalog_dictionaries(
        parties["merchant_users"], parties[terms_table] if terms_table else None
    )
    cells = scanning.unpivot_string_columns(parties.subset(tables))
    return count_mentions(cells, "value", COLUMN_KEYS, dictionaries, CONTEXT_RULES)


def build_catalog_dictionaries(
    users: DataFrame, custom_terms: DataFrame | None
) -> dict[str, DataFrame]:
    """Build the dictionaries of names, addresses, health terms and context rule cue words."""
    common_rows = [
        (kind, term)
        for kind, terms in COMMON_TERMS.items()
        for term in terms.split(", ")
    ]
    terms = create_local_dataframe(
        users.sparkSession, common_rows, "term_kind string, term string"
    )
    if custom_terms is not None:
        terms = terms.unionByName(custom_terms.select(terms.columns))

    def build_term_dictionary(kind: str) -> DataFrame:
        return build_dictionary(terms.where(col("term_kind") == kind), col("term"))

    names = distinct_rows(users, "first_name", "last_name")
    addresses = distinct_rows(users, "street_address")
    first_name = col("first_name")
    last_name = col("last_name")
    return {
        "person_name": build_dictionary(names, concat(first_name, lit(" "), last_name)),
        "given_name": build_dictionary(names, first_name, proper=True),
        "family_name": build_dictionary(names, last_name, proper=True),
        "street_address": build_dictionary(addresses, col("street_address")),
        "health_term": build_term_dictionary("health"),
        "name_cue": build_term_dictionary("name_cue"),
        "street_word": build_term_dictionary("street_word"),
    }
