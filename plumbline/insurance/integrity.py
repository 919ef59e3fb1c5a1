"""Key uniqueness, referential integrity and duplicate checks for contacts, policies and claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.text import ascii_lower, folded
from plumbline.insurance import sql
from plumbline.insurance.tables import Tables
from plumbline.operators import duplicates, keys
from plumbline.operators.cells import union_with_tag
from plumbline.operators.graph import resolve_reference_chains
from plumbline.operators.links import ForeignKey, join_fanout
from plumbline.plans.exports import check_foreign_keys
from plumbline.sources.storage import new_scratch_path


def duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail a uniqueness check and the number of contacts sharing each."""
    contacts = Tables(spark, data_dir).use_case("CONTACT")
    duplicates_df = keys.find_duplicate_values(
        contacts.extraction, contacts.rules.unique_columns, "contact_id"
    )
    return duplicates_df.withColumnRenamed("holders", "contact_count")


DUPLICATE_CONTACT_VALUES_SQL = f"""
    SELECT "column", value, count(*) AS count, count(DISTINCT contact_id) AS contact_count
    FROM ({sql.cells(sql.CONTACT_EXTRACTION, sql.CONTACTS, "contact_id,")})
    WHERE value IS NOT NULL
      AND "column" IN ({sql.uniqueness_check_columns("CONTACT")})
    GROUP BY ALL HAVING count(*) > 1
"""

CLAIM_KEYS = (
    "claim_id,loaded_at",
    "policy_id,loss_date",
    "policy_id,loss_date,cause_code,claimed_amount",
)


def composite_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each candidate composite key and of the full claim row."""
    claims = Tables(spark, data_dir)["claims"]
    candidate_keys = {label: label.split(",") for label in CLAIM_KEYS}
    return keys.key_uniqueness(claims, candidate_keys | {"*": claims.columns})


CLAIM_KEY_UNIQUENESS_SQL = sql.union_all(f"""
    SELECT '{label}' AS key_columns, sum(n)::BIGINT AS rows_counted, count(*) AS distinct_count,
           count(*) FILTER (n = 1) AS unique_count, max(n) AS largest_group,
           distinct_count / rows_counted AS distinctness, unique_count / rows_counted AS uniqueness
    FROM (
        SELECT count(*) AS n FROM claims
        WHERE {key.replace(",", " IS NOT NULL OR ")} IS NOT NULL GROUP BY {key}
    )
    """ for label, key in (*zip(CLAIM_KEYS, CLAIM_KEYS), ("*", ",".join(sql.CLAIMS))))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate contact IDs with their version counts and any conflicting columns."""
    contacts = Tables(spark, data_dir)["contacts"]
    return keys.find_conflicting_versions(
        contacts, "contact_id", ignore=["updated_at", "loaded_at"]
    )


_COMPARED_COLUMNS = sorted(
    sql.CONTACTS.keys() - {"contact_id", "updated_at", "loaded_at"}
)
_DIFFERING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_COLUMNS
)
CONTACT_VERSIONS_SQL = f"""
    SELECT contact_id, count(*) AS row_count, count(DISTINCT ({", ".join(_COMPARED_COLUMNS)})) AS versions,
           concat_ws(',', {_DIFFERING_COLUMN_EXPRS}) AS differing_columns
    FROM contacts GROUP BY contact_id HAVING count(*) > 1
"""

FOREIGN_KEYS = (
    ForeignKey("claims", "policy_id", "policies", "policy_id"),
    ForeignKey("claims", "contact_id", "contacts", "contact_id"),
    ForeignKey("policies", "contact_id", "contacts", "contact_id"),
    ForeignKey("quote_forms", "contact_id", "contacts", "contact_id"),
    ForeignKey("contacts", "merged_into", "contacts", "contact_id"),
    ForeignKey("claims", "broker_code", "brokers", "broker_code"),
    ForeignKey("policies", "broker_code", "brokers", "broker_code"),
    ForeignKey("claim_attachments", "claim_id", "claims", "claim_id"),
)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each foreign key references an existing row, and write out the orphans."""
    table_names = {name for fk in FOREIGN_KEYS for name in (fk.table, fk.parent)}
    tables = Tables(spark, data_dir).several(*table_names)
    return check_foreign_keys(tables, FOREIGN_KEYS, new_scratch_path(spark, "links"))


REFERENTIAL_INTEGRITY_SQL = sql.union_all(f"""
    SELECT '{fk.child}' AS child, '{fk.parent}' AS parent, count(*) AS total_count,
           count(*) - count(value) AS missing, count(value) FILTER (NOT known) AS orphan_rows,
           count(DISTINCT value) FILTER (NOT known) AS orphan_keys,
           count(*) FILTER (known) / count(*) AS valid_pct
    FROM (
        SELECT {fk.column} AS value,
               {fk.column} IN (SELECT {fk.parent_column} FROM {fk.parent}) AS known
        FROM {fk.table}
    )
    """ for fk in FOREIGN_KEYS)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join keys that cause fan-out when joining claims to contacts or attachments."""
    claims, contacts, attachments = (
        Tables(spark, data_dir)
        .several("claims", "contacts", "claim_attachments")
        .values()
    )
    fanout_by_join = {
        "claims_contacts": join_fanout(claims, contacts, "contact_id"),
        "claims_attachments": join_fanout(claims, attachments, "claim_id"),
    }
    return union_with_tag(fanout_by_join, "pairing")


JOIN_FANOUT_SQL = sql.union_all(
    f"""
    SELECT '{join_name}' AS pairing, {key} AS key_value, left_rows, right_rows,
           left_rows * (right_rows - 1) AS extra_rows
    FROM (SELECT {key}, count(*) AS left_rows FROM claims GROUP BY ALL)
    JOIN (SELECT {key}, count(*) AS right_rows FROM {table} GROUP BY ALL) USING ({key})
    WHERE right_rows > 1
    """
    for join_name, table, key in (
        ("claims_contacts", "contacts", "contact_id"),
        ("claims_attachments", "claim_attachments", "claim_id"),
    )
)


def merge_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged contacts to their surviving IDs, and report cycles and dangling references."""
    return resolve_reference_chains(
        Tables(spark, data_dir)["contacts"], "contact_id", "merged_into"
    )


MERGE_OUTCOMES_SQL = """
    WITH RECURSIVE targets AS (
        SELECT contact_id, max(merged_into) AS target FROM contacts
        WHERE merged_into IS NOT NULL GROUP BY ALL
    ), walk AS (
        SELECT contact_id, target AS reached, [contact_id] AS visited FROM targets
        UNION ALL
        SELECT walk.contact_id, target, list_append(visited, reached)
        FROM walk JOIN targets ON reached = targets.contact_id
        WHERE NOT list_contains(visited, reached)
    ), ends AS (
        SELECT contact_id, reached AS end_id, len(visited) AS hops FROM walk
        WHERE reached NOT IN (SELECT contact_id FROM targets)
    )
    SELECT contact_id,
           CASE WHEN end_id IS NULL THEN 'loop'
                WHEN end_id IN (SELECT contact_id FROM contacts) THEN 'resolved'
                ELSE 'dangling' END AS outcome,
           end_id, hops
    FROM targets LEFT JOIN ends USING (contact_id)
"""


def duplicate_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate contacts by shared email addresses and phone numbers."""
    identifiers = [
        duplicates.normalize_email(F.col("email")),
        duplicates.normalize_phone(F.col("phone")),
    ]
    contacts = Tables(spark, data_dir)["contacts"]
    return duplicates.cluster_by_shared_values(contacts, "contact_id", identifiers)


CONTACT_CLUSTERS_SQL = f"""
    WITH RECURSIVE held AS (
        SELECT contact_id, {sql.ascii_lower("trim(email, ' ')")} AS value
        FROM contacts WHERE contains(email, '@')
        UNION
        SELECT contact_id, regexp_replace(phone, '[^0-9]', '', 'g') AS value
        FROM contacts WHERE length(value) >= 7
    ), usable AS (
        FROM held QUALIFY count(*) OVER (PARTITION BY value) BETWEEN 2 AND 20
    ), links AS (
        SELECT DISTINCT a.contact_id, b.contact_id AS other
        FROM usable a JOIN usable b USING (value)
    ), reach AS (
        FROM links
        UNION
        SELECT reach.contact_id, links.other FROM reach JOIN links ON reach.other = links.contact_id
    )
    SELECT contact_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""


def near_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate contacts by name edit distance, blocking on birth date and postcode."""
    full_name = F.concat(folded("first_name"), F.lit(" "), folded("last_name"))
    postcode = F.nullif(ascii_lower(F.replace("postcode", F.lit(" "))), F.lit(""))
    contacts = Tables(spark, data_dir)["contacts"]
    blocking_keys = [F.col("birth_date"), postcode]
    pairs = duplicates.find_near_duplicate_pairs(
        contacts, "contact_id", full_name, blocking_keys
    )
    return pairs.toDF("contact_a", "contact_b", "distance")


SIMILAR_CONTACTS_SQL = f"""
    WITH people AS (
        SELECT DISTINCT contact_id, birth_date,
               {sql.ascii_lower("trim(first_name, ' ') || ' ' || trim(last_name, ' ')")} AS name,
               nullif({sql.ascii_lower("replace(postcode, ' ', '')")}, '') AS area
        FROM contacts
    )
    SELECT a.contact_id AS contact_a, b.contact_id AS contact_b,
           min({sql.edit_distance("a.name", "b.name")})::INT AS distance
    FROM people a JOIN people b USING (birth_date, area)
    WHERE a.contact_id < b.contact_id GROUP BY ALL HAVING distance <= 2
"""
