"""Parts of a text that common tokenizers encode independently of each other.

Neither a byte-level tokenizer, whose tokens begin at a space, nor one that marks
spaces inside its pieces joins a character with a space after it. So a text can
be cut at each space that follows a character other than white space, and parts
met before need no encoding again.
"""

from __future__ import annotations

import re

PART_END = re.compile(r"(?<=\S) ")
# A space at the start or after white space. Patterns that begin with a plain character are found faster.
MIXED = re.compile(r" (?<!\S )")


def text_parts(text: str) -> list[str]:
    """The parts of ``text``; each but the first followed one space, left out here."""
    return PART_END.split(text) if MIXED.search(text) else text.split(" ")
