"""A transparent keyword score and the two decision thresholds.

The stand-in score lets the cascade, the metrics and the filter seeding run and
be checked exactly without a trained model; a fitted classifier's probability
can be used in its place anywhere a ``score`` column is expected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from botwatch.functions.text import keyword_flag

# Score levels of the stand-in detector and the two decision thresholds.
SCORE_BOT, SCORE_AUTO, SCORE_FIX, SCORE_OTHER = 0.9, 0.5, 0.2, 0.05
OFFLINE_THRESHOLD = 0.5
ONLINE_THRESHOLD = 0.2


def standin_score(comment: Column | str = "comment") -> Column:
    """0.9 with 'bot', else 0.5 with 'auto' or 'updated', else 0.2 with 'fix', else 0.05."""
    return (F.when(keyword_flag(comment, "bot"), F.lit(SCORE_BOT))
            .when(keyword_flag(comment, "auto") | keyword_flag(comment, "updated"), F.lit(SCORE_AUTO))
            .when(keyword_flag(comment, "fix"), F.lit(SCORE_FIX))
            .otherwise(F.lit(SCORE_OTHER)))


def offline_bot(score: Column | str, threshold: float = OFFLINE_THRESHOLD) -> Column:
    """Offline rule: bot when the score is at least the threshold."""
    return (F.col(score) if isinstance(score, str) else score) >= F.lit(threshold)


def online_bot(score: Column | str, threshold: float = ONLINE_THRESHOLD) -> Column:
    """Online rule: bot when the score is strictly above the threshold."""
    return (F.col(score) if isinstance(score, str) else score) > F.lit(threshold)
