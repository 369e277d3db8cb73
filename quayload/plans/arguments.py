"""Typed access to a JSON job argument."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Sequence

from quayload.errors import InvalidJob

TARGET_KEYS = (
    "catalog",
    "db",
    "table",
    "table_format",
    "table_location",
    "table_schema",
)
COMMON_KEYS = (
    "source_system",
    "src_sys_format",
    "runtime",
    "outputmode",
    "partition_by",
)

# Placeholders for "unset", used by schedulers that require a value for every parameter.
_UNSET = (None, "", "NA")


class JobArguments:
    """Parsed job parameters. Error messages include keys but never potentially secret values.

    The `TARGET_KEYS` may have a one-word platform prefix, as in ``lake_table_location``, so that
    arguments written for another launcher run unchanged. They must all use the same prefix;
    otherwise an unrelated key such as ``backup_table_location`` could redirect a write.
    """

    def __init__(self, text: str):
        params = _parse_object(text, "the job argument")
        params = {key: value for key, value in params.items() if value not in _UNSET}
        target_keys = [
            key for key in params if _strip_platform_prefix(key) in TARGET_KEYS
        ]
        if (
            len({key.removesuffix(_strip_platform_prefix(key)) for key in target_keys})
            > 1
        ):
            raise InvalidJob(
                f"the target keys must share one prefix: {', '.join(target_keys)}"
            )
        self._values = {
            _strip_platform_prefix(key): value for key, value in params.items()
        }

    def __contains__(self, key: str) -> bool:
        return key in self._values

    def allow_only(self, keys: Sequence[str]) -> None:
        """Reject parameters outside ``keys``, `TARGET_KEYS` and `COMMON_KEYS` to catch typos."""
        for key in self._values:
            if key not in (*TARGET_KEYS, *COMMON_KEYS, *keys):
                raise InvalidJob(f"{key!r} is not a parameter of this kind of job")

    def text(self, key: str, default: str | None = None) -> str | None:
        value = self._values.get(key, default)
        if value is not None and not isinstance(value, str):
            raise InvalidJob(f"{key} must be text")
        return value

    def required(self, key: str) -> str:
        if key not in self:
            raise InvalidJob(f"{key} is required")
        return self.text(key)

    def secret(self, key: str) -> str | None:
        """Return a secret, resolving ``env:NAME`` so the value can stay off the command line."""
        return resolve_secret(self.text(key)) if key in self else None

    def choice(
        self, key: str, allowed: Sequence[str], default: str | None = None
    ) -> str:
        """Return the entry in ``allowed`` that matches the value, ignoring case."""
        value = self.text(key, default) or self.required(key)
        for option in allowed:
            if option.lower() == value.lower():
                return option
        raise InvalidJob(f"{key} must be one of {', '.join(allowed)}, not {value!r}")

    def flag(self, key: str, default: bool = False) -> bool:
        """Parse a JSON boolean or a case-insensitive 'true' or 'false' string."""
        value = str(self._values.get(key, default)).lower()
        if value not in ("true", "false"):
            raise InvalidJob(f"{key} must be true or false")
        return value == "true"

    def number(
        self, key: str, default: int | None = None, least: int = 1
    ) -> int | None:
        if key not in self:
            return default
        value = str(self._values[key])
        if not value.isdecimal() or int(value) < least:
            raise InvalidJob(f"{key} must be a whole number of at least {least}")
        return int(value)

    def names(self, key: str) -> tuple[str, ...]:
        """Parse names from a JSON array or a comma-separated string."""
        value = self._values.get(key, [])
        names = (
            [name.strip() for name in value.split(",")]
            if isinstance(value, str)
            else value
        )
        if not isinstance(names, list) or not all(
            name and isinstance(name, str) for name in names
        ):
            raise InvalidJob(f"{key} must be a list of names")
        return tuple(names)

    def mapping(self, key: str) -> dict[str, str]:
        """Parse a JSON object or JSON-encoded string into a dict of strings, dropping nulls."""
        value = self._values.get(key, {})
        entries = _parse_object(value, key) if isinstance(value, str) else value
        if not isinstance(entries, dict):
            raise InvalidJob(f"{key} must be a JSON object")
        return {
            name: item if isinstance(item, str) else json.dumps(item)
            for name, item in entries.items()
            if item is not None
        }


def resolve_secret(value: str) -> str:
    """Resolve ``env:NAME`` from the environment; return any other string unchanged."""
    if not value.startswith("env:"):
        return value
    name = value.removeprefix("env:")
    if name not in os.environ:
        raise InvalidJob(f"the environment variable {name} is not set")
    return os.environ[name]


def _strip_platform_prefix(key: str) -> str:
    unprefixed = key.partition("_")[2]
    return unprefixed if unprefixed in TARGET_KEYS else key


def _parse_object(text: str, label: str) -> dict:
    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        for key, count in Counter(key for key, _ in pairs).most_common(1):
            if count > 1:
                raise InvalidJob(f"{label} gives {key!r} more than once")
        return dict(pairs)

    try:
        parsed = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except json.JSONDecodeError as error:
        raise InvalidJob(f"{label} is not JSON: {error}") from None
    if not isinstance(parsed, dict):
        raise InvalidJob(f"{label} must be a JSON object")
    return parsed
