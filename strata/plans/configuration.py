"""Configuration for a source-to-silver pipeline, defined in a single JSON file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

from strata.errors import ConfigurationError
from strata.plans.entries import TableConfig
from strata.plans.silver import SqlModel


@dataclass(frozen=True)
class Configuration:
    """The bronze table configs (``entries``) and silver models (``facts``) for a daily load."""

    entries: list[TableConfig]
    facts: list[SqlModel]

    @classmethod
    def read(cls, path: str | Path) -> Configuration:
        """Parse a JSON file containing an object with ``extracts`` and ``histories`` lists, or a list of extracts.

        Each extract has the fields of a :class:`TableConfig`, and each history those of a :class:`SqlModel`.
        """
        config = json.loads(Path(path).read_text())
        config = {"extracts": config} if isinstance(config, list) else config
        if unknown_keys := config.keys() - {"extracts", "histories"}:
            raise ConfigurationError(
                f"{path} can have extracts and histories, but not {', '.join(sorted(unknown_keys))}"
            )
        try:
            facts = [SqlModel(**settings) for settings in config.get("histories", ())]
        except TypeError as error:
            raise ConfigurationError(
                f"a history in {path} is not one: {error}"
            ) from error
        return cls(
            [
                TableConfig.from_dict(settings)
                for settings in config.get("extracts", ())
            ],
            facts,
        )
