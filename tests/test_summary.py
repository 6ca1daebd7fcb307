"""The one-row summary agrees with the result tables it draws on."""

from __future__ import annotations

import math

import pytest

from reelcat.plans import jobs

from oracle_check import data_dir as data_root


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_matches_component_jobs(spark, folder):
    root = data_root(folder)
    summary = jobs.analysis_summary(spark, root).collect()
    assert len(summary) == 1
    s = summary[0]
    kpis = jobs.headline_kpis(spark, root).first()
    assert (s["films"], s["comments"]) == (kpis["films"], kpis["comments"])
    assert close(s["mean_score"], kpis["mean_score"]) and close(s["mean_votes"], kpis["mean_votes"])
    assert close(s["correlation"], jobs.score_vote_correlation(spark, root).first()["r"])
    assert close(s["coverage"], jobs.coverage_verdict(spark, root).first()["overall"])
    positive = jobs.sentiment_distribution(spark, root).where("label = 'positive'").first()
    assert close(s["positive_rate"], positive["rate"])
    top = jobs.top_rated(spark, root).where("position = 1").first()
    assert s["top_title"] == (top["title_cn"] if top else None)
    genre = jobs.genre_distribution(spark, root).where("position = 1").first()
    assert s["top_genre"] == (genre["genre"] if genre else None)
    expected_sample = "small" if s["films"] < 25 else ("complete" if s["films"] >= 250 else "partial")
    assert s["sample"] == expected_sample
