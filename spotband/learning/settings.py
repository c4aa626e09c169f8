"""Trainer settings and named presets."""

from dataclasses import dataclass, replace

from spotband.functions.regimes import SIX_REGIMES, THREE_REGIMES, Regimes


@dataclass(frozen=True)
class TrainerSettings:
    """Hyperparameters for training a model.

    ``name`` is the subfolder for the trainer's outputs, so presets never overwrite each other.
    Class weights are balanced, and the top regime's is then multiplied by ``spike_weight``.
    Training stops early after ``patience`` rounds without an improvement in validation loss.
    A larger ``min_leaf_rows`` keeps a tree from overfitting to a few heavily weighted spikes; the
    ``tune`` job chooses it on training folds.
    """

    name: str = "standard"
    regimes: Regimes = THREE_REGIMES
    rounds: int = 1000
    rate: float = 0.03
    depth: int = 8
    patience: int = 50
    spike_weight: float = 1.0
    min_leaf_rows: int = 1
    bins: int = 128
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.rounds, self.depth, self.patience, self.min_leaf_rows) < 1:
            raise ValueError("Rounds, depth, patience and leaf size must be at least 1")
        if not 0 < self.rate <= 1 or self.spike_weight <= 0:
            raise ValueError(
                "The rate must lie in (0, 1] and the spike weight be positive"
            )

    def shortened(self, rounds: int, depth: int) -> "TrainerSettings":
        """Return a copy with ``rounds`` and ``depth`` capped at the given values."""
        return replace(
            self, rounds=min(self.rounds, rounds), depth=min(self.depth, depth)
        )


STANDARD_PRESET = TrainerSettings()
AGGRESSIVE_PRESET = TrainerSettings(
    "aggressive", rounds=1500, rate=0.02, depth=12, patience=75, spike_weight=5.0
)
SIX_REGIMES_PRESET = TrainerSettings("six_regimes", SIX_REGIMES)
PRESETS = {
    preset.name: preset
    for preset in (STANDARD_PRESET, AGGRESSIVE_PRESET, SIX_REGIMES_PRESET)
}
