"""Sales prepared for readers who must not learn who bought."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.operators.joins import broadcast_if_small
from tableforge.plans.silver import valid_sales
from tableforge.session import run_folder
from tableforge.sources.retail import MEMBERS, read_table

PROFILE = ("id_ciudad", "genero", "rango_edad")
# Members that must share a profile before it is shown.
MIN_PROFILE_MEMBERS = 5


def member_codes(secret: str):
    """A column function from member ids (as text) to keyed digests.

    The secret travels inside the function, not as a literal, so that no query plan or event log shows it.
    """
    key = secret.encode()

    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda value: hmac.new(key, value.encode(), hashlib.sha256).hexdigest())
    return F.pandas_udf(code, "string")


def shown_profiles(members: DataFrame) -> DataFrame:
    """One row per member; the profile's columns are null if fewer than five members share it."""
    people = members.where("id_miembro IS NOT NULL").groupBy("id_miembro").agg(*[F.min(c).alias(c) for c in PROFILE])
    common = people.groupBy(*[F.col(c).alias(f"_{c}") for c in PROFILE]).count().where(
        F.col("count") >= MIN_PROFILE_MEMBERS)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    return people.join(broadcast_if_small(common), same, "left").select(
        "id_miembro", *[F.col(f"_{c}").alias(c) for c in PROFILE])


def share_sales_without_identities(spark: SparkSession, folder: str, secret: str | None = None,
                                   out_dir: str | None = None) -> DataFrame:
    """Write and return valid sales lines with member codes for ids and without rare member profiles.

    The same ``secret`` gives a member the same code in every run.  Without one, a random secret is drawn
    and forgotten, so the codes of this run match those of no other.
    """
    people = shown_profiles(read_table(spark, folder, MEMBERS)).withColumn(
        "member_code", member_codes(secret or secrets.token_hex(32))(F.col("id_miembro").cast("string")))
    lines = valid_sales(spark, folder).select("id_miembro", "id_tienda", "art_id", "fec_trans", "qty_vendida", "line_value")
    shared = lines.join(people, "id_miembro").select("member_code", *PROFILE, *lines.columns[1:])
    path = (out_dir or run_folder(spark, "share_sales_without_identities")) + "/shared_sales"
    shared.write.mode("overwrite").parquet(path)
    return spark.read.schema(shared.schema).parquet(path)
