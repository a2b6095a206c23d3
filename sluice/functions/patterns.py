"""Regular expressions of the quote form, in Java syntax for ``rlike``.

``\\A`` and ``\\z`` anchor the whole value (``$`` would also match before a final
newline), and the white-space class is spelled out because Java's ``\\s`` misses
the no-break and other Unicode spaces that JavaScript treats as white space.
Possessive quantifiers keep the long-value cases linear.
"""

from __future__ import annotations

from sluice.functions.text import JS_WHITESPACE_CLASS

WS = JS_WHITESPACE_CLASS

# One DNS-style label of the HTML "valid e-mail address": 1 to 63 ASCII letters,
# digits or hyphens, not starting or ending with a hyphen.
EMAIL_LABEL = r"[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"

# <input type="email">: LOCAL@LABEL(.LABEL)*, LOCAL from the HTML atext set.
BLOCKING_EMAIL = r"\A[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]++@" + EMAIL_LABEL + r"(?:\." + EMAIL_LABEL + r")*+\z"

# <input type="tel" pattern>: digits, plus, hyphen and white space only (empty passes).
BLOCKING_PHONE = r"\A[0-9+\-" + WS + r"]*+\z"

# The page script's e-mail check: X@Y with no @ or white space in X or Y, and a dot
# inside Y that is neither its first nor its last character.  Written so that the
# first dot after Y's first character decides, which keeps the match linear.
ADVISORY_EMAIL = (
    r"\A[^" + WS + r"@]++@[^" + WS + r"@][^" + WS + r"@.]*+\.[^" + WS + r"@]++\z"
)

# The page script's phone check: an optional plus, then at least ten characters that
# are each a digit, white space, parenthesis or hyphen.
ADVISORY_PHONE = r"\A\+?[0-9" + WS + r"()\-]{10,}+\z"

# A JSON string token, used to blank out strings before looking at JSON structure.
JSON_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

# A JSON scalar once its strings are blanked: "", a number, true, false or null.
JSON_SCALAR = r'\A(?:""|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)\z'

# JSON insignificant white space.
JSON_WHITESPACE = " \t\n\r"

# The same checks for a value whose JavaScript white space has been folded to plain
# spaces (``fold_js_whitespace``).  Folding is one character for one character, so
# lengths and positions are unchanged, and the character classes become small
# ASCII sets that match much faster than the Unicode ranges above.
BLOCKING_PHONE_FOLDED = r"\A[0-9+\- ]*+\z"
ADVISORY_EMAIL_FOLDED = r"\A[^ @]++@[^ @][^ @.]*+\.[^ @]++\z"
ADVISORY_PHONE_FOLDED = r"\A\+?[0-9 ()\-]{10,}+\z"
