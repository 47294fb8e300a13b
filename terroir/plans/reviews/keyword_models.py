"""Keyword-based stub models for dry runs of the sentiment jobs without an external service.

Each public function is a model factory with the same interface as a real one. Responses vary in case and whitespace
to mimic a hosted model.
"""

from collections.abc import Callable, Iterable

from terroir.plans.reviews.labels import NEGATIVE, POSITIVE

POSITIVE_KEYWORDS = ("calme", "agréable", "propre")
NEGATIVE_KEYWORDS = ("bruit", "sale", "insécurité")
GLOSSARY = {"calme": "quiet", "agréable": "pleasant", "bruit": "noise", "sale": "dirty"}
ENGLISH_POSITIVE_KEYWORDS = ("quiet", "pleasant")
ENGLISH_NEGATIVE_KEYWORDS = ("noise", "dirty")


def _count_keywords(text: str, keywords: Iterable[str]) -> int:
    return sum(text.count(keyword) for keyword in keywords)


def two_way_labeller() -> Callable[[str], str]:
    """Return a model that predicts positive unless negative keywords outnumber positive ones."""
    return lambda text: (
        " Positive"
        if _count_keywords(text, POSITIVE_KEYWORDS)
        >= _count_keywords(text, NEGATIVE_KEYWORDS)
        else "NEGATIVE "
    )


def three_way_labeller() -> Callable[[str], str]:
    """Return a model that predicts positive or negative by keyword majority, or an invalid label on a tie."""

    def predict_label(text: str) -> str:
        net_score = _count_keywords(text, POSITIVE_KEYWORDS) - _count_keywords(
            text, NEGATIVE_KEYWORDS
        )
        if net_score == 0:
            return "mitigé"
        return " Positive " if net_score > 0 else "negative"

    return predict_label


def glossary_translator() -> Callable[[str], list[str]]:
    """Return a model that translates glossary words into English and outputs the text as a single segment."""

    def translate(text: str) -> list[str]:
        for french, english in GLOSSARY.items():
            text = text.replace(french, english)
        return [text]

    return translate


def english_scorer() -> Callable[[str], tuple[str, float, float]]:
    """Return a model that outputs a label and the Laplace-smoothed proportions of positive and negative keywords."""

    def score(text: str) -> tuple[str, float, float]:
        positive_count = _count_keywords(text, ENGLISH_POSITIVE_KEYWORDS) + 1
        negative_count = _count_keywords(text, ENGLISH_NEGATIVE_KEYWORDS) + 1
        total = positive_count + negative_count
        return (
            POSITIVE if positive_count >= negative_count else NEGATIVE,
            positive_count / total,
            negative_count / total,
        )

    return score
