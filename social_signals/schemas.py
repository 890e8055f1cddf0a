"""Declared schemas of the landed inputs and the stored tables.

Inputs are always read with these schemas, never inferred, so a new file
with a drifting shape fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_moderator", T.BooleanType()),
    T.StructField("is_subscriber", T.BooleanType()),
    T.StructField("is_turbo", T.BooleanType()),
])

CHAT_EVENTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("author", AUTHOR),
])

REPLY_TO = T.ArrayType(T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
]))

SCRAPED_POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("created_at", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("cashtags", T.ArrayType(T.StringType())),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_id_str", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("urls", T.ArrayType(T.StringType())),
    T.StructField("photos", T.ArrayType(T.StringType())),
    T.StructField("video", T.IntegerType()),
    T.StructField("thumbnail", T.StringType()),
    T.StructField("retweet", T.BooleanType()),
    T.StructField("nlikes", T.LongType()),
    T.StructField("nreplies", T.LongType()),
    T.StructField("nretweets", T.LongType()),
    T.StructField("quote_url", T.StringType()),
    T.StructField("search", T.StringType()),
    T.StructField("near", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("user_rt_id", T.StringType()),
    T.StructField("user_rt", T.StringType()),
    T.StructField("retweet_id", T.StringType()),
    T.StructField("reply_to", REPLY_TO),
    T.StructField("retweet_date", T.StringType()),
    T.StructField("translate", T.StringType()),
    T.StructField("trans_src", T.StringType()),
    T.StructField("trans_dest", T.StringType()),
])

PUBLIC_METRICS = T.StructType([
    T.StructField("retweet_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
])

API_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("possibly_sensitive", T.BooleanType()),
    T.StructField("entities", T.StructType([
        T.StructField("urls", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
    ])),
    T.StructField("referenced_tweets", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
    T.StructField("public_metrics", PUBLIC_METRICS),
])

API_RESPONSES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("meta", T.StructType([T.StructField("result_count", T.LongType())])),
    T.StructField("data", T.ArrayType(API_ITEM)),
])

COMMENT = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("comment_url", T.StringType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("comment_time", T.TimestampType()),
    T.StructField("commenter_id", T.StringType()),
])

PAGE_FEED = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("post_url", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("comments", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("shares", T.LongType()),
    T.StructField("reactions", T.MapType(T.StringType(), T.LongType())),
    T.StructField("link", T.StringType()),
    T.StructField("comments_full", T.ArrayType(COMMENT)),
])

DISCORD_ID = T.DecimalType(30, 0)

CHANNEL_EXPORT = T.StructType([
    T.StructField("channel_id", DISCORD_ID),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("author_id", DISCORD_ID),
    T.StructField("author", T.StringType()),
    T.StructField("posted", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("attachments", T.StringType()),
    T.StructField("reactions", T.StringType()),
])

VIDEO_LISTINGS = T.StructType([
    T.StructField("streamer", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("data", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
])

ENGAGEMENT_SNAPSHOTS = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("reply_count", T.LongType()),
    T.StructField("quote_count", T.LongType()),
])

TRANSLATION_RESULTS = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("translated_text", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

ASPECT_SCORES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("aspect", T.StringType()),
    T.StructField("positive", T.DoubleType()),
    T.StructField("neutral", T.DoubleType()),
    T.StructField("negative", T.DoubleType()),
])

WATCH_KEYWORDS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("keyword_group", T.StringType()),
    T.StructField("facebook_keyword", T.StringType()),
    T.StructField("overloaded", T.StringType()),
    T.StructField("dtime", T.TimestampType()),
])

WATCH_ACCOUNTS = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("profile_url", T.StringType()),
    T.StructField("account_group", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("label", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

LABELLED_TEXTS = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("language", T.StringType()),
])

POST_ARCHIVES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

INPUTS = {
    "post_archives": POST_ARCHIVES,
    "labelled_texts": LABELLED_TEXTS,
    "chat_events": CHAT_EVENTS,
    "scraped_posts": SCRAPED_POSTS,
    "api_responses": API_RESPONSES,
    "page_feed": PAGE_FEED,
    "channel_export": CHANNEL_EXPORT,
    "video_listings": VIDEO_LISTINGS,
    "engagement_snapshots": ENGAGEMENT_SNAPSHOTS,
    "translation_results": TRANSLATION_RESULTS,
    "aspect_scores": ASPECT_SCORES,
    "watch_keywords": WATCH_KEYWORDS,
    "watch_accounts": WATCH_ACCOUNTS,
    "lexicon": LEXICON,
    "documents": DOCUMENTS,
}

# The four sentiment columns every stored text table carries.
SCORE_COLUMNS = ["sentiment", "how_positive", "how_neutral", "how_negative"]
