"""Pre-tokenize text into the pieces that byte-level BPE encodes independently.

Letter and digit classes depend on the Unicode version. tiktoken uses 16.0 while ``regex`` uses a
later version, so characters assigned in between are masked before matching.
"""

import re

import regex

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16.0.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_POST_UNICODE_16_CLASS = "".join(
    "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
    for hex_range in _POST_UNICODE_16_RANGES
)
# A single range check rejects most characters before the full character class is tested.
_POST_UNICODE_16_PATTERN = re.compile(
    f"[{_POST_UNICODE_16_CLASS[0]}-{_POST_UNICODE_16_CLASS[-1]}](?<=[{_POST_UNICODE_16_CLASS}])"
)
_REPLACEMENT_CHAR = "\ufffd"


def pretokenize(text: str, pattern: "regex.Pattern") -> list[str]:
    """Return all matches of ``pattern``, using Unicode 16.0 letter and digit classes."""
    masked_text, num_masked = _POST_UNICODE_16_PATTERN.subn(_REPLACEMENT_CHAR, text)
    if num_masked or pattern.groups:
        return [
            text[match.start() : match.end()] for match in pattern.finditer(masked_text)
        ]
    return pattern.findall(text, concurrent=False)
