"""Functions that SQL text can call by name. Each is one SQL expression, which the optimizer places into the plan."""

from __future__ import annotations

from pyspark.sql import SparkSession

# name: parameters, type and body
MASKING = {
    "mask_id": ("value STRING, secret STRING", "STRING", "sha2(concat(secret, value), 256)"),
    "mask_network": (
        "ip STRING", "STRING",
        r"CASE WHEN ip RLIKE r'\A[0-9]{1,3}([.][0-9]{1,3}){3}\z' THEN concat(substring_index(ip, '.', 3), '.0') END",
    ),
    "page_of": ("url STRING", "STRING", "substring_index(substring_index(url, '?', 1), '#', 1)"),
}


def register_scalar(spark: SparkSession, name: str, parameters: str, returns: str, body: str) -> None:
    """Offer a SQL expression as a function for the rest of the session, replacing one of the same name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {returns} RETURN {body}")


def register_masking(spark: SparkSession) -> None:
    """Offer the masking rules.

    ``mask_id(value, secret)`` is the SHA-256 digest of the secret and the value, ``mask_network(ip)`` an IPv4 address
    without its last group (null for anything else), ``page_of(url)`` a URL without query and fragment. Null stays null.
    """
    for name, parts in MASKING.items():
        register_scalar(spark, name, *parts)
