"""Tunable parameters of the labelling engine.

One frozen object carries every threshold, alias list and cap, so a run can be
reproduced from its saved settings and a scoring job uses exactly the values
the dictionary and model were built with.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace


# The three classes a name can be labelled with, in the order used for reports.
LABELS = ("male", "female", "both")

# How labels are shown to users of an enriched table.
DISPLAY_LABELS = {"male": "Male", "female": "Female", "both": "Both / Unisex"}

# Route names written to the prediction_source column.
ROUTE_DICTIONARY = "Dictionary"
ROUTE_MIXED = "Mixed"
ROUTE_MODEL = "ML Model"

# Evidence sources and their provenance bits.
SOURCE_UCI = "UCI"
SOURCE_WGND = "WGND"
SOURCE_BITS = {SOURCE_UCI: 1, SOURCE_WGND: 2}
# File-name prefix (compared case-insensitively) that marks WGND evidence files.
WGND_PREFIX = "wgnd_"


@dataclass(frozen=True)
class Settings:
    # Decision thresholds.
    unisex_margin: float = 0.15
    min_confidence: float = 0.60
    both_threshold: float = 0.25
    # Blend of model probabilities and dictionary shares for weak entries.
    blend_model_weight: float = 0.65
    blend_dictionary_weight: float = 0.35
    # Keys keep only the first token of a name.
    first_token_only: bool = True

    # Column aliases, each list in priority order.
    name_aliases: tuple[str, ...] = ("name", "first_name", "firstname", "given_name", "fullname", "full_name")
    label_aliases: tuple[str, ...] = ("gender", "sex")
    weight_aliases: tuple[str, ...] = ("count", "probability", "prob", "wgt", "nobs", "weight")
    # Extra header words that mark a first line as a header.
    other_header_words: tuple[str, ...] = ("code", "src", "langcode")
    # File extensions the loader reads (compared case-insensitively).
    readable_extensions: tuple[str, ...] = (".csv", ".txt")
    # Delimiters and encodings tried when sniffing a file, in trial order.
    delimiters: tuple[str, ...] = (",", ";", "\t", "|")
    encodings: tuple[str, ...] = ("utf-8-sig", "utf-8", "cp1252", "latin1")
    # Number of non-blank lines the delimiter sniffer looks at.
    sniff_lines: int = 20

    # Character n-gram features.
    ngram_min: int = 2
    ngram_max: int = 5
    min_document_frequency: int = 2
    max_features: int = 250_000

    # Training sample.
    test_share: float = 0.20
    seed: int = 42
    max_model_rows: int = 600_000
    hard_share: float = 0.75
    confidence_buffer: float = 0.05
    both_boost: float = 1.50
    max_both_share: float = 0.40
    pool_overdraw: float = 1.30

    # Logistic regression: it ends when a Newton step moves no name's class
    # score by more than the tolerance. The ceiling only guards against a run
    # that never settles; a few dozen steps are usual.
    max_iter: int = 200
    tolerance: float = 1e-3
    # Training rows per partition during the fit: at least and at most, as far as there are cores and rows.
    least_rows_per_fit_partition: int = 12_500
    rows_per_fit_partition: int = 50_000
    # "rows" balances classes by row counts, "weight" by summed evidence weight.
    class_weight_mode: str = "rows"

    # Joins broadcast a side only when its row count is known to be at most this.
    broadcast_row_limit: int = 200_000

    # Threshold grid of the sweep, outermost axis first.
    sweep_min_confidence: tuple[float, ...] = (0.55, 0.60, 0.65, 0.70)
    sweep_unisex_margin: tuple[float, ...] = (0.10, 0.15, 0.20)
    sweep_both_threshold: tuple[float, ...] = (0.20, 0.25, 0.30)

    # Optional allow-list of exact file names; empty means every listed file.
    allowed_files: tuple[str, ...] = field(default_factory=tuple)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        raw = json.loads(text)
        fields = {k: tuple(v) if isinstance(v, list) else v for k, v in raw.items()}
        return cls(**fields)


DEFAULT = Settings()
