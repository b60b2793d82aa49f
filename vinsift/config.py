"""Presets that define the default semantics of the jobs.

Nothing here is hard-wired into an operator: every operator takes these values
as parameters, and the presets only give the jobs their defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Label columns that validation checks for conflicts, in output order.
LABELS: tuple[str, ...] = ("make", "model", "year", "body")

# Label that preprocessing, training and prediction work on.
TARGET_LABEL = "model"

# Column that identifies a vehicle.
KEY = "vin"

# Field values that the landing-file reader turns into nulls (the usual
# missing-value spellings of CSV exports).
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Names of the three text vectorizers.
BIGRAMS = "Bigrams"
HASHING = "Hash vectorizer"
TFIDF = "TF-IDF"
VECTORIZERS: tuple[str, ...] = (BIGRAMS, HASHING, TFIDF)

# Width of the hashed feature space.
HASH_WIDTH = 1 << 20


@dataclass(frozen=True)
class Candidate:
    """One point of the hyper-parameter grid."""

    vectorizer: str
    learning_rate: float
    depth: int
    iterations: int

    def key(self) -> tuple:
        return (self.vectorizer, self.learning_rate, self.depth, self.iterations)


@dataclass(frozen=True)
class TuningConfig:
    """Nested cross-validation settings.

    ``label`` is the column to learn, ``l2`` damps leaf values, and ``bins`` bounds the
    number of value ranges per feature that splits can tell apart.
    """

    candidates: tuple[Candidate, ...]
    folds: int = 2
    seed: int = 1
    l2: float = 3.0
    bins: int = 16
    label: str = TARGET_LABEL
    experiment: str = "vin_model"


# The configuration a scheduled training run uses.
ACTIVE = TuningConfig(candidates=(Candidate(BIGRAMS, 0.15, 10, 10),), folds=2, seed=1)


def grid(vectorizers=VECTORIZERS, learning_rates=(0.1, 0.15), depths=(8, 10),
         iterations=(10,)) -> tuple[Candidate, ...]:
    """Full cross product of the given parameter lists, in ascending order."""
    out = [Candidate(v, lr, d, it) for v in vectorizers for lr in learning_rates
           for d in depths for it in iterations]
    return tuple(sorted(out, key=Candidate.key))


# The wide search: three vectorizers, two learning rates, two depths.
WIDE = TuningConfig(candidates=grid(), folds=2, seed=1)


@dataclass
class Paths:
    """Locations of the zones a full refresh writes."""

    root: str
    raw_zone: str = field(init=False)
    quarantine: str = field(init=False)
    validated: str = field(init=False)
    training: str = field(init=False)
    runs: str = field(init=False)
    models: str = field(init=False)

    def __post_init__(self) -> None:
        r = self.root.rstrip("/")
        self.raw_zone = f"{r}/raw_zone"
        self.quarantine = f"{r}/upload_quarantine"
        self.validated = f"{r}/validated"
        self.training = f"{r}/training_labels"
        self.runs = f"{r}/runs"
        self.models = f"{r}/models"
