"""Pairs of differently spelled names."""

from __future__ import annotations

from casetrends.operators.matching import name_pairs
from casetrends.plans import jobs, monitoring

# Well-known short and long names of countries, with roughly their case and death counts of mid-2020.
FIRST = [("Central African Republic", 4599, 59), ("Congo (Brazzaville)", 3200, 54), ("Congo (Kinshasa)", 8844, 208),
         ("Cote d'Ivoire", 15655, 96), ("Saint Vincent and the Grenadines", 52, 0), ("South Korea", 14203, 300),
         ("United Arab Emirates", 59177, 345), ("United Kingdom", 301708, 45844), ("Kosovo", 7413, 185), ("France", 1, 1), (None, 5, 5)]
SECOND = [("CAR", 4614, 59), ("Congo", 3546, 58), ("DRC", 9309, 215), ("Ivory Coast", 16447, 103), ("St. Vincent Grenadines", 55, None),
          ("S. Korea", 14519, 303), ("UAE", 61845, 354), ("UK", 308134, 46413), ("Aruba", 171, 3), ("France", 9, 9), (None, 5, 5)]
SCHEMA = "name string, f0 long, f1 long"


def test_each_name_is_paired_once(spark):
    rows = name_pairs(spark.createDataFrame(FIRST, SCHEMA), spark.createDataFrame(SECOND, SCHEMA), 2).collect()
    assert {r.first_name: r.second_name for r in rows} == {a[0]: b[0] for a, b in zip(FIRST[:8], SECOND[:8])}
    assert len(rows) == 8 and all(0 <= r.score <= 1 for r in rows)


def test_names_alone(spark):
    names = [spark.createDataFrame([(r[0],) for r in side], "name string") for side in (FIRST, SECOND)]
    got = {r.first_name: r.second_name for r in name_pairs(*names).collect()}
    assert got["United Kingdom"] == "UK" and got["South Korea"] == "S. Korea" and "Kosovo" not in got and "France" not in got
    assert name_pairs(names[0].where("false"), names[1]).count() == 0


def test_compared_sources_gain_the_pairs(spark, sf001):
    pairs = monitoring.match_country_names(spark, sf001).collect()
    assert [r.stats_country for r in pairs] == ["Qutukeria Islands"]
    compared = monitoring.compare_matched_sources(spark, sf001)
    before = jobs.compare_sources(spark, sf001)
    assert compared.columns == before.columns and compared.count() == before.count() + len(pairs)
