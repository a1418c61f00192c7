"""Text normalization helpers used by other rules and the matching jobs."""

from string import ascii_lowercase, ascii_uppercase

from orderloom.functions.rule import rule


@rule(returns="boolean")
def is_filled(text: str) -> str:
    """Check whether the text contains a non-space character. Never returns null."""
    return f"coalesce(trim({text}) <> '', false)"


@rule()
def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


@rule()
def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


@rule()
def name_key(text: str) -> str:
    """Normalize a name's ASCII case and spacing for use as a match key; null if blank."""
    return ascii_upper.sql(f"nullif(regexp_replace(trim({text}), '  +', ' '), '')")


@rule()
def reference_key(text: str) -> str:
    """Keep only a reference's ASCII letters and digits, uppercased; null if there are none."""
    return ascii_upper.sql(rf"nullif(regexp_replace({text}, r'\P{{Alnum}}+', ''), '')")


@rule()
def title_case(text: str) -> str:
    """Capitalize each alphanumeric sequence, so `d'ARVO-tek` becomes `D'Arvo-Tek`.

    Spark's `initcap` only treats spaces as word boundaries.
    """
    word_chars = r"\p{L}\p{N}"
    tokens = (
        f"regexp_extract_all(lower({text}), r'[{word_chars}]+|[^{word_chars}]+', 0)"
    )
    capitalized = "concat(upper(substr(piece, 1, 1)), substr(piece, 2))"
    return f"""array_join(
        transform({tokens}, piece -> IF(piece RLIKE r'^[{word_chars}]', {capitalized}, piece)), ''
    )"""
