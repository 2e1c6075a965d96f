"""Column expressions over binary values: picture signatures and base64."""

from pyspark.sql import Column, functions as F

# Leading bytes that identify a picture format, as hex.
PNG_SIGNATURE = "89504E470D0A1A0A"
JPEG_SIGNATURE = "FFD8FF"
GIF_SIGNATURES = ["474946383761", "474946383961"]  # GIF87a, GIF89a
RIFF_TAG = "52494646"  # RIFF, then four length bytes, then WEBP
WEBP_TAG = "57454250"


def picture_format(content: Column) -> Column:
    """'png', 'jpeg', 'gif' or 'webp' from the leading bytes, else null.

    Only the first twelve bytes are inspected, so this stays cheap for
    large bodies and never depends on the declared content type.
    """
    head = F.hex(F.substring(content, 1, 12))
    return (
        F.when(head.startswith(PNG_SIGNATURE), F.lit("png"))
        .when(head.startswith(JPEG_SIGNATURE), F.lit("jpeg"))
        .when(head.startswith(GIF_SIGNATURES[0]) | head.startswith(GIF_SIGNATURES[1]), F.lit("gif"))
        .when(head.startswith(RIFF_TAG) & (F.substring(head, 17, 8) == WEBP_TAG), F.lit("webp"))
    )


def base64_line(content: Column) -> Column:
    """Base64 text on one line (Spark's encoder wraps at 76 characters)."""
    return F.regexp_replace(F.base64(content), r"[\r\n]", "")


def base64_bytes(text: Column) -> Column:
    """Bytes of base64 text; null for null or invalid text."""
    return F.try_to_binary(text, F.lit("base64"))


def utf8_text(value: Column) -> Column:
    """UTF-8 text of bytes, null when the bytes are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))
