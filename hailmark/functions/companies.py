"""Mappings between license codes, company names and company numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, lit, try_element_at

from hailmark.functions.columns import ColumnOrName, as_column

# License code of each ride-hailing company.
COMPANY_BY_LICENSE = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}
COMPANIES = sorted(COMPANY_BY_LICENSE.values())


def company_of(license_column: str) -> Column:
    """Map a license code to its company name, or null if there is no exact match."""
    cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in COMPANY_BY_LICENSE.items()
    )
    return expr(f"CASE {license_column} {cases} END")


def company_number(company: ColumnOrName = "company") -> Column:
    """Return the company's 1-based index in alphabetical order, preserving nulls."""
    return array_position(lit(COMPANIES), as_column(company))


def company_name(index: ColumnOrName) -> Column:
    """Look up a company name by index; the inverse of `company_number`."""
    return try_element_at(lit(COMPANIES), as_column(index).try_cast("int"))
