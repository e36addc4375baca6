import pytest

from cadinho.lineage import Lineage, ParentLink, RootFilter
from cadinho.transfers import ENDPOINTS, LINEAGE

ROOTS = [RootFilter("a", "owner")]


def link(child, parent):
    return ParentLink(child, f"{parent}_fk", parent, "id")


def test_accepts_links_in_any_order():
    lineage = Lineage(ROOTS, [link("b", "c"), link("d", "a"), link("c", "a")])
    assert lineage.tables == ["a", "c", "d", "b"]
    assert lineage.leading_to("b").tables == ["a", "c", "b"]
    assert lineage.key_columns("c") == {"a_fk", "id"}


@pytest.mark.parametrize(
    ("links", "message"),
    [
        ([link("b", "c"), link("c", "b")], "cycle: b -> c -> b"),
        ([link("b", "b")], "cycle: b -> b"),
        ([link("b", "nowhere")], "nowhere is neither a root nor linked"),
        ([link("b", "a"), link("a", "b")], "more than once: a"),
    ],
)
def test_rejects_cycles_unknown_parents_and_duplicate_tables(links, message):
    with pytest.raises(ValueError, match=message):
        Lineage(ROOTS, links)


def test_gold_lineage_covers_all_endpoints():
    assert sorted(LINEAGE.tables) == sorted(ENDPOINTS)
