"""Decision rules as column expressions.

Two different rules turn three numbers into a label and a confidence:
:func:`resolve_evidence` stores a dictionary entry's label from its evidence
scores, and :func:`decide_label` makes the final call from three class
probabilities. Thresholds may be literals or columns, so a threshold sweep can
evaluate many settings in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from onomast.settings import DEFAULT, DISPLAY_LABELS, Settings

Num = Column | float


def _c(x: Num) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _decision(label: Column, confidence: Column) -> Column:
    return F.struct(label.alias("label"), confidence.cast("double").alias("confidence"))


def shares(male: Column, female: Column, both: Column) -> tuple[Column, Column, Column]:
    """Scores divided by their total; one third each when the total is not positive."""
    total = male + female + both
    third = F.lit(1.0) / F.lit(3.0)

    def share(x: Column) -> Column:
        return F.when(total > 0, F.try_divide(x, total)).otherwise(third)

    return share(male), share(female), share(both)


def resolve_evidence(
    male: Column,
    female: Column,
    both: Column,
    unisex_margin: Num = DEFAULT.unisex_margin,
    both_threshold: Num = DEFAULT.both_threshold,
) -> Column:
    """Stored label and confidence of a dictionary entry from its three scores.

    First match wins: no evidence gives both at 0; a large both share gives
    both at that share; a small male/female gap gives both at one minus the
    gap; otherwise the larger of male and female. Both-confidence is clamped
    to [0, 1].
    """
    total = male + female + both
    m = F.try_divide(male, total)
    f = F.try_divide(female, total)
    b = F.try_divide(both, total)
    gap = F.abs(m - f)

    def clamp(x: Column) -> Column:
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), x))

    return (
        F.when(total <= 0, _decision(F.lit("both"), F.lit(0.0)))
        .when(b >= _c(both_threshold), _decision(F.lit("both"), clamp(b)))
        .when(gap <= _c(unisex_margin), _decision(F.lit("both"), clamp(F.lit(1.0) - gap)))
        .when(m >= f, _decision(F.lit("male"), m))
        .otherwise(_decision(F.lit("female"), f))
    )


def decide_label(
    male: Column,
    female: Column,
    both: Column,
    min_confidence: Num = DEFAULT.min_confidence,
    unisex_margin: Num = DEFAULT.unisex_margin,
    both_threshold: Num = DEFAULT.both_threshold,
) -> Column:
    """Final label and confidence from three class probabilities.

    First match wins: a top probability under the minimum confidence gives
    both at that probability; a small male/female gap gives both at one minus
    the gap; a both probability at or over its threshold that is also the
    largest gives both; otherwise the larger of male and female.
    """
    top = F.greatest(male, female, both)
    gap = F.abs(male - female)
    return (
        F.when(top < _c(min_confidence), _decision(F.lit("both"), top))
        .when(gap <= _c(unisex_margin), _decision(F.lit("both"), F.lit(1.0) - gap))
        .when((both >= _c(both_threshold)) & (both >= F.greatest(male, female)), _decision(F.lit("both"), both))
        .when(male >= female, _decision(F.lit("male"), male))
        .otherwise(_decision(F.lit("female"), female))
    )


def argmax_label(male: Column, female: Column, both: Column) -> Column:
    """Label of the largest probability; ties go to the earlier of both, female, male."""
    return (
        F.when((both >= female) & (both >= male), F.lit("both"))
        .when(female >= male, F.lit("female"))
        .otherwise(F.lit("male"))
    )


def blend(model: tuple[Column, Column, Column], dictionary: tuple[Column, Column, Column], settings: Settings = DEFAULT):
    """Per class, a fixed mix of model probability and dictionary share."""
    wm, wd = F.lit(settings.blend_model_weight), F.lit(settings.blend_dictionary_weight)
    return tuple(wm * m + wd * d for m, d in zip(model, dictionary))


def display_label(label: Column) -> Column:
    """User-facing spelling of a label."""
    out = F.lit(DISPLAY_LABELS["both"])
    for key in ("female", "male"):
        out = F.when(label == key, F.lit(DISPLAY_LABELS[key])).otherwise(out)
    return out


def hash_probabilities(key: Column) -> tuple[Column, Column, Column]:
    """Deterministic stand-in scorer: three probabilities from the key's MD5.

    Bytes 1, 2 and 3 of the digest, each plus one, divided by their sum. It
    lets the routing, blending and evaluation be run and checked exactly
    without a trained model, and serves as a reproducible baseline.
    """
    digest = F.md5(F.encode(key, "UTF-8"))

    def byte(i: int) -> Column:
        return F.conv(F.substring(digest, 2 * i - 1, 2), 16, 10).cast("double") + F.lit(1.0)

    a, b, c = byte(1), byte(2), byte(3)
    total = a + b + c
    return a / total, b / total, c / total
