"""Posts with filled labels, and the refreshed dashboard."""

from __future__ import annotations

import math
import re

import pytest

from hirescope.operators.labelling import fit_labeller, text_counts
from hirescope.plans import dashboard, enrichment, posts
from hirescope.sources import tables
from hirescope.sources.tables import Snapshot


def plain_words(text: str) -> str:
    return " ".join(re.findall(r"\w+", re.sub(r"[@#]\w*", "", re.sub(r"https?://\S+", "", text)).lower()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enriched_posts_keep_own_values_and_have_no_gaps(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    done = enrichment.posts_enrichment(spark, base).toPandas().set_index("id_str")
    own = tables.social_posts(spark, base).toPandas().drop_duplicates("id_str").set_index("id_str").loc[done.index]
    assert done.index.is_unique and set(done.index) == set(own.index) and not done.isna().any().any()
    words = own["full_text"].map(plain_words)
    assert (done["clean_text"] == own["clean_text"].fillna(words)).all()
    assert done["held_out"].sum() == math.ceil(len(done) / 5)
    for label in ("sentiment", "is_promo"):
        stated = own[label].notna()
        assert (done.loc[stated, label] == own.loc[stated, label]).all()
        assert (done.loc[~stated, label] == done.loc[~stated, f"{label}_model"]).all()
        assert done.groupby(words)[f"{label}_model"].nunique().max() == 1
        judged = stated & done["held_out"]
        right = (done.loc[judged, f"{label}_model"] == own.loc[judged, label]).mean()
        assert right > own.loc[judged, label].value_counts(normalize=True).iloc[0]


def test_labels_that_agree_or_lack(spark):
    # Made-up texts for the test.
    rows = [("good ride", "a", None), ("", "a", None), ("late driver", None, None)]
    counted = text_counts(spark.createDataFrame(rows, "words string, same string, none boolean"), "words")
    found = fit_labeller(counted, "none").predict(fit_labeller(counted, "same").predict(counted, "x"), "y")
    assert [(r["x"], r["y"]) for r in found.collect()] == [("a", None)] * 3
    assert dict(found.dtypes)["y"] == "boolean"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_holds_every_figure_of_its_panels(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = dashboard.dashboard_refresh(spark, base).collect()
    got = {(r["panel"], r["item"], r["measure"]): r["value"] for r in rows}
    assert len(got) == len(rows)
    want = {("post_kpis", "all", k): v for k, v in posts.post_kpis(spark, base).first().asDict().items()}
    want |= {("spam_by_hour", str(r["hour"]), "posts"): r["posts"] for r in posts.spam_by_hour(spark, base).collect()}
    want |= {("top_words", r["word"], k): r[k] for r in posts.top_words(spark, base).collect() for k in ("rank", "frequency")}
    panels = {panel for panel, _, _ in want}
    assert {k: v for k, v in got.items() if k[0] in panels} == pytest.approx(want)
    total = lambda panel: sum(v for (p, _, m), v in got.items() if p == panel and m == "posts")
    assert total("daily_sentiment") == got["post_kpis", "all", "organic_posts"]
    assert total("spam_by_hour") == got["post_kpis", "all", "promo_posts"]


def test_snapshot_does_not_see_later_files(spark, sf0001, scratch):
    path = f"{scratch}/social_posts.parquet"
    rows = tables.social_posts(spark, sf0001)
    rows.write.parquet(path)
    state = Snapshot(scratch)
    before = posts.post_kpis(spark, state).first()
    rows.write.mode("append").parquet(path)
    assert posts.post_kpis(spark, state).first() == before
    assert posts.post_kpis(spark, scratch).first()["organic_posts"] == 2 * before["organic_posts"]
