"""Design matrix construction for linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from airloom.operators.nulls import flag_name


class LookupFeature(NamedTuple):
    """A feature read from a small lookup table, indexed by one integer input per axis."""

    inputs: Sequence[str]
    table: np.ndarray


@dataclass(frozen=True)
class DesignMatrix:
    """Named SQL ``inputs`` and their derived features, computed inside the task so only the inputs leave the JVM.

    Each input listed in ``medians`` gets a 0/1 null indicator and is imputed with its median. A median of
    ``None`` means there were no values to compute it from, so only the indicator is kept.
    """

    inputs: Mapping[str, str]
    medians: Mapping[str, float | None] = field(default_factory=dict)
    lookups: Mapping[str, LookupFeature] = field(default_factory=dict)

    @property
    def _kept(self) -> list[str]:
        return [name for name in self.inputs if self.medians.get(name, 0) is not None]

    @property
    def features(self) -> list[str]:
        return [*self._kept, *map(flag_name, self.medians), *self.lookups]

    def matrix(self, inputs: np.ndarray) -> np.ndarray:
        """Build the feature matrix from an array with one column per input."""
        index_by_name = {name: i for i, name in enumerate(self.inputs)}

        def take_columns(names) -> np.ndarray:
            return inputs.take([index_by_name[name] for name in names], axis=1)

        raw_values = take_columns(self._kept)
        imputed = np.where(
            np.isnan(raw_values),
            [self.medians.get(name, np.nan) for name in self._kept],
            raw_values,
        )
        lookup_values = (
            table[tuple(take_columns(names).astype(int).T)]
            for names, table in self.lookups.values()
        )
        return np.column_stack(
            [imputed, np.isnan(take_columns(self.medians)), *lookup_values]
        )
