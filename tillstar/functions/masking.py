"""PII masking functions. Malformed values are fully redacted; nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, substring, substring_index, when

REDACTED = "****"

_DOTTED_QUAD = r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z"


def mask_email(address: Column) -> Column:
    """Mask an email, keeping the domain and the first two characters of a local part longer than two."""
    domain = substring_index(address, "@", -1)
    local_length = length(address) - length(domain) - 1
    return (
        when(
            local_length > 2,
            concat(substring(address, 1, 2), lit(f"{REDACTED}@"), domain),
        )
        .when(local_length >= 0, concat(lit(f"{REDACTED}@"), domain))
        .when(address.isNotNull(), REDACTED)
    )


def mask_ip(address: Column) -> Column:
    """Mask an IPv4 address to its /24 network by zeroing the last octet."""
    network = concat(substring_index(address, ".", 3), lit(".0"))
    return when(address.rlike(_DOTTED_QUAD), network).when(
        address.isNotNull(), REDACTED
    )
