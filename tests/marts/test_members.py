"""All tax IDs in these tests are synthetic."""

from cadinho.marts.members import malformed_member_tax_ids
from cadinho.session import create_small_dataframe
from tests.support import to_multiset

MEMBER_TAX_ID = "04718203900161"


def test_detects_reformatted_masked_and_mistyped_member_tax_ids(any_spark):
    malformed_ids = {
        "04.718.203/9001-61": "reformatted",
        "4718203900161": "reformatted",
        "***182039*****": "masked",
        "**.*18.203/9***-**": "masked",
        "04718203900761": "mistyped",
    }
    ignored_ids = [
        MEMBER_TAX_ID,
        "***18203******",
        "*" * 14,
        "***182038*****",
        "%182039%",
        "04718203900771",
        "",
        None,
    ]
    df = create_small_dataframe(
        any_spark, zip([*malformed_ids, *ignored_ids]), "tax_id string"
    )
    expected = (
        (tax_id, MEMBER_TAX_ID, category) for tax_id, category in malformed_ids.items()
    )
    assert to_multiset(
        malformed_member_tax_ids(df, "tax_id", [MEMBER_TAX_ID])
    ) == to_multiset(expected)
