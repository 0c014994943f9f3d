"""Numeric SQL expressions for finiteness checks, strict parsing and deterministic ranking."""


def full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs({value}) < double('inf'))"


def parse_number(text: str) -> str:
    """Parse a decimal number with optional sign, exponent and surrounding spaces; null if invalid or on overflow.

    The cast validates the syntax. The character allowlist stops it from also accepting "NaN", "1d" or "0x1p3".
    """
    number = f"try_cast(if({text} RLIKE '[^-+.0-9eE ]', NULL, {text}) AS double)"
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def ranking_key(value: str) -> str:
    """Round ``value`` to 12 significant digits so that floating-point summation order cannot break ties."""
    return f"double(format_string('%.11e', {value}))"
