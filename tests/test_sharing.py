"""Shared sales: stable codes per secret, no rare profiles, no secret in the plan."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableforge.plans import sharing
from tableforge.plans.silver import valid_sales


def test_codes_depend_on_the_secret_and_hide_members(spark, odd, scratch):
    def shared(secret: str, name: str) -> list:
        return sharing.share_sales_without_identities(spark, odd, secret, f"{scratch}/{name}").collect()
    first, again, other = shared("made-up secret", "a"), shared("made-up secret", "b"), shared("another", "c")
    lines = valid_sales(spark, odd)
    assert len(first) == lines.count()
    codes = [{r["member_code"] for r in rows} for rows in (first, again, other)]
    assert codes[0] == codes[1] and not codes[0] & codes[2]
    assert len(codes[0]) == lines.select("id_miembro").distinct().count()


def test_rare_profiles_are_hidden(spark):
    members = spark.range(9).select(
        F.col("id").alias("id_miembro"), F.when(F.col("id") < 5, F.lit(1)).otherwise(2).alias("id_ciudad"),
        F.lit(None).cast("string").alias("genero"), F.lit("18-25").alias("rango_edad"))
    found = {r["id_miembro"]: (r["id_ciudad"], r["rango_edad"]) for r in
             sharing.shown_profiles(members.union(members)).collect()}
    assert found == {i: (1, "18-25") if i < 5 else (None, None) for i in range(9)}


def test_the_plan_does_not_show_the_secret(spark):
    coded = spark.range(3).select(sharing.member_codes("made-up secret")(F.col("id").cast("string")))
    assert "made-up secret" not in coded._jdf.queryExecution().toString()
