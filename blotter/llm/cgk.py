"""CGK embedding of edit distance into Hamming distance, with bit-sampling LSH on the output.

Based on Chakraborty, Goldenberg and Koucký (STOC 2016) and Zhang and Zhang, "EmbedJoin" (KDD 2017).
A random walk emits the symbol at its cursor, then advances or stays based on a random bit that
depends on the symbol and the step. Walks over two similar sequences diverge at an edit but quickly
resynchronize because they share the same random bits, so their outputs match at most positions.

Here the random bits repeat every ``PHASES`` steps. A single walk over a text therefore contains
the embedding of every window, starting in some phase, so the text is embedded once rather than
once per window. The query sequences are instead embedded once per starting phase.
"""

from dataclasses import dataclass

import numpy as np

PHASES = 4
# Sequence separator. It resets the walk to phase 0, so earlier sequences have no effect.
BOUNDARY = 0


def _count_steps(coins: int, phase: int) -> int:
    """Count the steps spent on a symbol. Bit ``p`` of ``coins + 1`` advances in phase ``p``."""
    return next(
        step + 1 for step in range(PHASES) if (coins + 1) >> (phase + step) % PHASES & 1
    )


def _coins_for_exit_phase(phase: int) -> int:
    """Return the coin flips that make every walk reach the next symbol in ``phase``."""
    return (1 << (phase - 1) % PHASES) - 1


def _pack_transitions(exit_phases: np.ndarray) -> np.ndarray:
    """Pack each transition into one byte, holding a two-bit exit phase per entry phase."""
    return (exit_phases << 2 * np.arange(PHASES)).sum(axis=-1).astype(np.uint8)


_STEP_COUNTS = np.array(
    [[_count_steps(c, p) for p in range(PHASES)] for c in range(2**PHASES - 1)],
    np.uint8,
)
_TRANSITIONS = _pack_transitions((_STEP_COUNTS + np.arange(PHASES)) % PHASES)
_EXIT_PHASES = np.arange(256)[:, None] >> 2 * np.arange(PHASES) & 3
# Lookup table for the composition of two transitions, indexed by the second and then the first.
_COMPOSED_TRANSITIONS = _pack_transitions(_EXIT_PHASES[:, _EXIT_PHASES]).ravel()


def _compute_entry_phases(transitions: np.ndarray) -> np.ndarray:
    """Compute each symbol's entry phase, starting from phase 0, with a pairwise prefix scan."""
    if len(transitions) < 2:
        return np.zeros(len(transitions), np.uint8)
    padded = np.pad(transitions, (0, len(transitions) % 2))
    phases = np.empty_like(padded)
    phases[::2] = _compute_entry_phases(_COMPOSED_TRANSITIONS.take(padded.view("<u2")))
    phases[1::2] = padded[::2] >> 2 * phases[::2] & 3
    return phases[: len(transitions)]


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding and the sets of output coordinates sampled from it."""

    coins: np.ndarray
    samples: list[np.ndarray]

    @classmethod
    def draw(
        cls, rng: np.random.Generator, alphabet: int, span: int, bits: int
    ) -> "Walk":
        """Draw a walk with two samples of up to ``bits`` coordinates spread over ``span`` steps."""
        coins = rng.integers(len(_STEP_COUNTS), size=alphabet, dtype=np.uint8)
        coins[BOUNDARY] = _coins_for_exit_phase(0)
        grid = np.linspace(0, span - 1, min(bits, span))
        jittered = grid + np.pad(
            rng.uniform(-1, 1, (2, len(grid[1:-1]))), ((0, 0), (1, 1))
        )
        return cls(
            coins, [np.unique(sample.round().astype(int)) for sample in jittered]
        )

    def stays(self, symbols: np.ndarray, phase: int = 0) -> np.ndarray:
        """Return how many times each symbol is emitted when every sequence starts in ``phase``."""
        coins = self.coins.take(symbols)
        if phase:
            coins[symbols == BOUNDARY] = _coins_for_exit_phase(phase)
        return _STEP_COUNTS.take(
            coins << 2 | _compute_entry_phases(_TRANSITIONS.take(coins))
        )


def compute_lsh_keys(embedding: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Slide the sampled coordinates along the embedding and hash the symbols at each offset."""
    n_keys = max(len(embedding) - sample[-1], 0)
    keys = np.zeros(n_keys, np.uint32)
    for coordinate in sample:
        keys += embedding[coordinate : coordinate + n_keys]
        keys *= np.uint32(0x9E3779B1)
    return keys
