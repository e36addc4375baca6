"""Column name quoting, validation and normalisation for Silver."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_replace, translate

from cadinho.transfers import AUDIT_COLUMN

# Characters that become an underscore in a Silver column name.
SEPARATORS = " -/:."

# Appended to a source key that would otherwise collide with the audit column.
SOURCE_SUFFIX = "__source"

_UNDERSCORES = "_" * len(SEPARATORS)
# Matches what Python's str.strip() removes: Unicode whitespace and the four ASCII information separators.
_SURROUNDING_WHITESPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


class NameCollisionError(ValueError):
    """Raised when multiple source keys normalise to the same Silver column name."""


def quoted(name: str) -> str:
    """Quote `name` as an identifier, handling any dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a reference to the column with the literal name `name`."""
    return col(quoted(name))


def require_columns(
    available: Iterable[str], required: Iterable[str], table: str = "the table"
) -> None:
    """Raise `MissingColumnsError` listing any `required` columns that are not in `available`."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(f"{table} has no column {', '.join(missing)}")


def silver_name(key: str) -> str:
    """Normalise a key for Silver. Surrounding spaces become underscores; other surrounding whitespace is stripped."""
    return key.lower().translate(str.maketrans(SEPARATORS, _UNDERSCORES)).strip()


def silver_name_of(key: Column) -> Column:
    """Apply the `silver_name` normalisation to a column of keys."""
    return regexp_replace(
        translate(lower(key), SEPARATORS, _UNDERSCORES), _SURROUNDING_WHITESPACE, ""
    )


def silver_names(keys: Iterable[str]) -> list[str]:
    """Return the Silver column names for a table's keys, in order. Raise `NameCollisionError` if any collide."""
    keys_by_name = defaultdict(list)
    for key in keys:
        keys_by_name[silver_name(key)].append(key)
    collisions = [
        f"{key_group} all become {name!r}"
        for name, key_group in keys_by_name.items()
        if len(key_group) > 1
    ]
    if collisions:
        raise NameCollisionError("; ".join(collisions))
    return list(keys_by_name)


def numbered_silver_names(keys: Sequence[str]) -> list[str]:
    """Like `silver_names`, but resolve collisions by appending `_2`, `_3` and so on.

    The unsuffixed name goes to the key that is already normalised, or otherwise to the first key.
    """
    name_by_key = {}
    base_names = set(map(silver_name, keys))
    used_names = set()
    for key in sorted(keys, key=lambda key: key != silver_name(key)):
        name = silver_name(key)
        if name in used_names:
            name = next(
                candidate
                for n in count(2)
                if (candidate := f"{name}_{n}") not in base_names
                and candidate not in used_names
            )
        name_by_key[key] = name
        used_names.add(name)
    return [name_by_key[key] for key in keys]


def stored_name(key: str) -> str:
    """Return the column name for a source key, adding a suffix if it would collide with the audit column."""
    return key + SOURCE_SUFFIX if _is_reserved(key) else key


def source_key(name: str) -> str:
    """Return the source key for a stored column name. The inverse of `stored_name`."""
    return name.removesuffix(SOURCE_SUFFIX) if _is_reserved(name) else name


def source_keys(columns: Iterable[str]) -> list[str]:
    """Return the source keys for a stored table's columns, excluding the audit column."""
    return [source_key(name) for name in columns if name != AUDIT_COLUMN]


def _is_reserved(name: str) -> bool:
    return silver_name(re.sub(rf"({SOURCE_SUFFIX})+\Z", "", name)) == AUDIT_COLUMN
