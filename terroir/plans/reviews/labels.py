"""Sentiment labels. A document with a null sentiment is pending scoring."""

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
POLAR_LABELS = (POSITIVE, NEGATIVE)
LABELS = (*POLAR_LABELS, NEUTRAL)
