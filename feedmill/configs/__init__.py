"""Bundled YAML job configs that can be copied and adapted."""

from __future__ import annotations

from pathlib import Path

from feedmill.plans.config import Config, load_config

CONFIG_DIR = Path(__file__).parent


def load_bundled_configs(*names: str) -> list[Config]:
    """Load bundled configs by file stem."""
    return [load_config(CONFIG_DIR / f"{name}.yaml") for name in names]
