"""Dashboard reports checked against Python over the same scored rows."""

from __future__ import annotations

import collections
import datetime as dt

from social_signals.plans import dashboard, stored


def test_sentiment_daily_matches_the_scored_posts(spark, small):
    scored = dashboard.score_unscored(stored.posts(spark, small), stored.lexicon(spark, small)).collect()
    groups = collections.defaultdict(list)
    for r in scored:
        groups[(r["created_at"].date(), r["search_filter"])].append(r["sentiment"])
    got = {(r["day"], r["search_filter"]): r for r in dashboard.sentiment_daily(spark, small).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        assert row["posts"] == len(values)
        assert row["positive"] + row["neutral"] + row["negative"] == len(values)
        assert abs(row["mean_sentiment"] - sum(values) / len(values)) < 1e-9
        assert row["positive"] == sum(v >= 0.05 for v in values)
    assert all(isinstance(k[0], dt.date) for k in got)


def test_pending_batch_pages_by_key_like_by_offset(spark, small):
    from social_signals.plans import chat
    limit, offset, after, pages = 7, 0, None, 0
    while True:
        by_offset = [tuple(r) for r in chat.pending_batch(spark, small, offset=offset, limit=limit)
                     .orderBy("position").collect()]
        by_key = [tuple(r) for r in chat.pending_batch(spark, small, offset=offset, limit=limit, after=after)
                  .orderBy("position").collect()]
        assert by_key == by_offset
        if not by_key or pages == 3:
            break
        assert [r[0] for r in by_key] == list(range(offset + 1, offset + len(by_key) + 1))
        offset, after, pages = offset + len(by_key), (by_key[-1][1], by_key[-1][2]), pages + 1
    assert pages > 0


def test_sentiment_report_scores_only_unscored_rows(spark, small):
    from social_signals.operators import sentiment
    rows = stored.posts(spark, small).collect()
    scores = {r["tweet"]: r["sentiment"] for r in sentiment.score_texts(
        stored.posts(spark, small).select("tweet"), stored.lexicon(spark, small), "tweet").collect()}
    report = {(r["Search_Term"], r["Tweet_ID"]): r for r in dashboard.sentiment_report(spark, small).collect()}
    assert len(report) == len(rows)
    for r in rows:
        got = report[(r["search_filter"], r["tweet_id"])]
        unscored = all(r[c] is None for c in ("sentiment", "how_positive", "how_neutral", "how_negative"))
        want = scores.get(r["tweet"]) if unscored else r["sentiment"]
        assert got["Sentiment_Compound_Score"] == want and got["Sentiment_score"] is None
        label = None if want is None else "Positive" if want >= 0.05 else "Negative" if want <= -0.05 else "Neutral"
        assert got["Sentiment_Label"] == label
        assert (got["Tweet_Text"], got["Users_Tagged"], got["User_ID"]) == \
            (r["tweet"], r["twitter_handle"], r["twitter_name"])
