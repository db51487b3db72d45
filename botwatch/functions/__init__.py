"""Column-level functions: per-edit features, signatures, scores and hashing."""

from botwatch.functions.text import (
    KEYWORDS,
    comment_keywords,
    edit_size,
    formatted_time,
    interval_text,
    keyword_flag,
    signature,
)
from botwatch.functions.score import standin_score, offline_bot, online_bot
from botwatch.functions.murmur import bloom_positions, bloom_positions_local, murmur3_32

__all__ = [
    "KEYWORDS", "comment_keywords", "edit_size", "formatted_time", "interval_text",
    "keyword_flag", "signature", "standin_score", "offline_bot", "online_bot",
    "bloom_positions", "bloom_positions_local", "murmur3_32",
]
