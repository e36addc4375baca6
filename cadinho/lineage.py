"""Table relationships: root tables are filtered by member, and child tables by their parent's keys."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RootFilter:
    """Rule that filters `table` to rows whose `column` is in the member list."""

    table: str
    column: str


@dataclass(frozen=True)
class ParentLink:
    """Rule that filters `table` to rows whose foreign key `column` matches `key` in the filtered `parent` table."""

    table: str
    column: str
    parent: str
    key: str


@dataclass(frozen=True)
class Lineage:
    """A forest of table dependencies. Roots and links may be listed in any order.

    With `integer_keys`, member IDs and join keys are compared as 64-bit integers even when stored as strings.
    Otherwise, strings are compared exactly, and are cast to integers only when compared with an integer.
    """

    roots: Sequence[RootFilter]
    links: Sequence[ParentLink] = ()
    integer_keys: bool = False

    def __post_init__(self) -> None:
        rule_counts = Counter(rule.table for rule in (*self.roots, *self.links))
        duplicates = sorted(table for table, count in rule_counts.items() if count > 1)
        if duplicates:
            raise ValueError(f"configured more than once: {', '.join(duplicates)}")
        for table in rule_counts:
            self.ancestry(table)

    @classmethod
    def from_dict(cls, config: Mapping) -> "Lineage":
        """Build a lineage from parsed JSON with lists of `roots` (`RootFilter`) and `links` (`ParentLink`)."""
        roots = [RootFilter(**root) for root in config["roots"]]
        links = [ParentLink(**link) for link in config.get("links", ())]
        return cls(roots, links, config.get("integer_keys", False))

    @property
    def tables(self) -> list[str]:
        """All tables in topological order, parents before children."""
        return sorted(
            (rule.table for rule in (*self.roots, *self.links)),
            key=lambda table: (self.depth(table), table),
        )

    def rule(self, table: str) -> RootFilter | ParentLink:
        for rule in (*self.roots, *self.links):
            if rule.table == table:
                return rule
        raise ValueError(f"{table} is neither a root nor linked to a parent")

    def children(self, table: str) -> list[ParentLink]:
        return [link for link in self.links if link.parent == table]

    def ancestry(self, table: str) -> list[str]:
        """Return `table` followed by its ancestors up to the root."""
        chain = [table]
        while isinstance(rule := self.rule(chain[-1]), ParentLink):
            if rule.parent in chain:
                raise ValueError(
                    f"the links form a cycle: {' -> '.join([*chain, rule.parent])}"
                )
            chain.append(rule.parent)
        return chain

    def depth(self, table: str) -> int:
        return len(self.ancestry(table)) - 1

    def key_columns(self, table: str) -> set[str]:
        """Return the filter column of `table` and the join keys that its children reference."""
        return {self.rule(table).column, *(link.key for link in self.children(table))}

    def leading_to(self, *tables: str) -> "Lineage":
        """Return the lineage restricted to `tables` and their ancestors."""
        required_tables = {
            ancestor for table in tables for ancestor in self.ancestry(table)
        }
        return replace(
            self,
            roots=[root for root in self.roots if root.table in required_tables],
            links=[link for link in self.links if link.table in required_tables],
        )
