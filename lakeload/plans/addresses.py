"""Quality queries over the address dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import normalise_upper, postal_shape
from lakeload.plans import tables as T

A = "AddressSK"


def same_postal_address(addresses: DataFrame) -> DataFrame:
    """Normalised (street, city, postal code, country) tuples held by two or more address keys.

    Rows without a street or a postal code after normalising are left out; a
    null city or country is a value of its own.
    """
    norm = addresses.select(
        A,
        normalise_upper("StreetLine").alias("street"),
        normalise_upper("CityName").alias("city"),
        normalise_upper("PostalCode").alias("postal_code"),
        normalise_upper("CountryCode").alias("country_code"),
    ).where(F.col("street").isNotNull() & F.col("postal_code").isNotNull())
    groups = norm.groupBy("street", "city", "postal_code", "country_code").agg(
        F.count_distinct(A).alias("address_count"), F.min(A).alias("first_address")
    )
    return groups.where(F.col("address_count") >= 2)


def duplicate_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address records that are the same postal address under different keys."""
    return same_postal_address(T.read(spark, source_dir, T.ADDRESSES))


DUPLICATE_ADDRESSES_SQL = """
WITH norm AS (
    SELECT AddressSK,
           nullif(upper(trim(StreetLine)), '') AS street,
           nullif(upper(trim(CityName)), '') AS city,
           nullif(upper(trim(PostalCode)), '') AS postal_code,
           nullif(upper(trim(CountryCode)), '') AS country_code
    FROM dim_address
)
SELECT street, city, postal_code, country_code,
       count(DISTINCT AddressSK) AS address_count, min(AddressSK) AS first_address
FROM norm WHERE street IS NOT NULL AND postal_code IS NOT NULL
GROUP BY street, city, postal_code, country_code
HAVING count(DISTINCT AddressSK) >= 2
"""


def code_description_pairs(addresses: DataFrame) -> DataFrame:
    """Each stored (country code, description) pair, and how many descriptions its code has."""
    pairs = addresses.groupBy("CountryCode", "CountryDescription").agg(F.count(F.lit(1)).alias("row_count"))
    # Counted per code and joined back (nulls equal), so no task holds a whole code's pairs.
    per_code = pairs.groupBy("CountryCode").agg(F.count(F.lit(1)).alias("descriptions_for_code")).alias("c")
    p = pairs.alias("p")
    return p.join(per_code, F.col("p.CountryCode").eqNullSafe(F.col("c.CountryCode"))).select(
        "p.CountryCode", "p.CountryDescription", "p.row_count", "c.descriptions_for_code"
    )


def country_code_description_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country codes with the descriptions stored beside them."""
    return code_description_pairs(T.read(spark, source_dir, T.ADDRESSES))


COUNTRY_CODE_DESCRIPTION_PAIRS_SQL = """
WITH pairs AS (
    SELECT CountryCode, CountryDescription, count(*) AS row_count
    FROM dim_address GROUP BY CountryCode, CountryDescription
)
SELECT CountryCode, CountryDescription, row_count,
       count(*) OVER (PARTITION BY CountryCode) AS descriptions_for_code
FROM pairs
"""


def postal_shapes(addresses: DataFrame) -> DataFrame:
    """Rows and rows with an extension per postal-code shape (digits as 9, letters as A)."""
    return addresses.groupBy(postal_shape("PostalCode").alias("shape")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("PostalCodeExtension").alias("with_extension"),
    )


def postal_code_shape_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal code formats by shape."""
    return postal_shapes(T.read(spark, source_dir, T.ADDRESSES))


POSTAL_CODE_SHAPE_PROFILE_SQL = """
SELECT regexp_replace(regexp_replace(PostalCode, '[0-9]', '9', 'g'), '\\pL', 'A', 'g') AS shape,
       count(*) AS row_count, count(PostalCodeExtension) AS with_extension
FROM dim_address
GROUP BY 1
"""
