"""Email address validation and pseudonymization for erasure."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_like, sha2, substring

# Matches a valid email address, allowing one trailing newline.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?\z"

# Replacement for an erased customer's names, and the prefix and domain of the pseudonymous email.
MASKED_NAME = "ANONYMIZED"
PSEUDONYM_PREFIX = "anon_"
PSEUDONYM_DOMAIN = "@example.com"


def is_valid_email(email: Column | str) -> Column:
    """Check whether the email is well formed. Null input returns false rather than null."""
    return coalesce(regexp_like(email, lit(EMAIL_PATTERN)), lit(False))


def pseudonymous_email(customer_id: Column | str) -> Column:
    """Derive a deterministic pseudonymous email from the id. Its 32-bit hash can collide, so don't use it as a key."""
    return concat(
        lit(PSEUDONYM_PREFIX),
        substring(sha2(customer_id, 256), 1, 8),
        lit(PSEUDONYM_DOMAIN),
    )


def masked_values(customer_id: Column | str) -> dict[str, Column]:
    """Return the masked value that replaces each PII field on erasure."""
    return {
        "first_name": lit(MASKED_NAME),
        "last_name": lit(MASKED_NAME),
        "email": pseudonymous_email(customer_id),
    }
