"""Detection, normalisation, surrogate generation and formatting rules for fixed-format PII and credentials."""

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from random import Random

from featureworks.llm.person_names import get_script

# Access key prefixes documented by their issuers.
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_DIGITS = tuple(string.digits)
_ESCAPED_WHITESPACE_PATTERN = r"\\+[nrt]"
_KEY_ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
)
# After this many collisions, treat the value space as saturated and allow longer surrogates.
_ATTEMPTS_PER_LENGTH = 6


@dataclass(frozen=True)
class PiiFormat:
    """Rules for one kind of entity. Only texts that contain one of the ``cues`` substrings are searched.

    The last matched group of ``pattern`` is the mention. ``value`` normalises it to a canonical form, or returns
    ``None`` for a false positive. ``invent`` generates a surrogate, and ``write`` formats it to match a mention.
    """

    cues: tuple[str, ...]
    pattern: re.Pattern
    value: Callable[[str], str | None]
    invent: Callable[[str, Random, int], str]
    write: Callable[[str, str], str] = lambda surrogate, mention: surrogate


def cased_like(surrogate: str, mention: str) -> str:
    return (
        surrogate.upper()
        if mention.isupper()
        else surrogate.title() if mention[0].isupper() else surrogate
    )


def _randomize_chars(value: str, random: Random, attempt: int = 0) -> str:
    """Replace each digit with a random digit, and each letter with a random letter of the same script and case."""
    extra_digits = "".join(
        random.choices(string.digits, k=attempt // _ATTEMPTS_PER_LENGTH)
    )
    return (
        "".join(random.choice(_peers(character)) for character in value) + extra_digits
    )


def _peers(character: str) -> str:
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block = ord(character) // 64 * 64
    char_class = unicodedata.category(character), get_script(character)
    return "".join(
        c
        for c in map(chr, range(block, block + 64))
        if (unicodedata.category(c), get_script(c)) == char_class
    )


def _strip_separators(mention: str) -> str:
    return re.sub(r"[\W_]", "", mention)


def _format_like(surrogate: str, mention: str) -> str:
    """Format the surrogate with the mention's whitespace and punctuation."""
    characters = iter(surrogate)
    return "".join(
        next(characters) if original.isalnum() else original for original in mention
    ) + "".join(characters)


def _parse_key_body(mention: str) -> str | None:
    return (
        _strip_separators(re.sub(_ESCAPED_WHITESPACE_PATTERN, "", mention))
        if re.search("[A-Za-z0-9+/]{16}", mention)
        else None
    )


def _format_key(surrogate: str, mention: str) -> str:
    characters = iter(surrogate)
    return re.sub(
        rf"({_ESCAPED_WHITESPACE_PATTERN})|[^\W_]",
        lambda match: match[1] or next(characters),
        mention,
    ) + "".join(characters)


def _generate_secret(value: str, random: Random, attempt: int) -> str:
    for alphabet in _KEY_ALPHABETS:
        if set(value) <= set(alphabet):
            return "".join(
                random.choices(alphabet, k=len(value) + attempt // _ATTEMPTS_PER_LENGTH)
            )
    return _randomize_chars(value, random, attempt)


def _generate_email(value: str, random: Random, attempt: int) -> str:
    """Generate an address under a reserved example domain, so that it cannot reach a real recipient."""
    mailbox, _, domain = value.partition("@")
    *subdomains, _, tld = domain.split(".")
    labels = [
        *(_randomize_chars(label, random) for label in subdomains),
        "example",
        tld if tld in ("net", "org") else "com",
    ]
    return f"{_randomize_chars(mailbox, random, attempt)}@{'.'.join(labels)}"


def _parse_ip_address(mention: str) -> str | None:
    try:
        return str(ipaddress.ip_address(mention))
    except ValueError:
        return None


def _generate_ipv4(value: str, random: Random, attempt: int) -> str:
    ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    keep_lengths = attempt < _ATTEMPTS_PER_LENGTH
    return ".".join(
        str(random.choice(ranges[len(octet)] if keep_lengths else range(256)))
        for octet in value.split(".")
    )


def _generate_ipv6(value: str, random: Random, attempt: int) -> str:
    def generate_hextet(match: re.Match) -> str:
        num_digits = min(len(match[0]) + attempt // _ATTEMPTS_PER_LENGTH, 4)
        return f"{random.randrange(16 ** (num_digits - 1), 16**num_digits):x}"

    return re.sub("[0-9a-f]+", generate_hextet, value)


def _generate_mac_address(value: str, random: Random, attempt: int) -> str:
    """Generate a locally administered MAC address, which cannot collide with a vendor-assigned one."""
    return f"{random.randrange(64) * 4 + 2:02x}{random.getrandbits(40):010x}"


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(value - 9 * (value > 9) for value in weighted) % 10)


def _parse_card_number(mention: str) -> str | None:
    digits = _strip_separators(mention)
    return digits if luhn_check_digit(digits[:-1]) == digits[-1] else None


def _generate_card_number(value: str, random: Random, attempt: int) -> str:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the card network."""
    body = value[0] + _randomize_chars(value[1:-1], random, attempt)
    return body + luhn_check_digit(body)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in account + country + '00')) % 97:02d}"


def _parse_iban(mention: str) -> str | None:
    iban = _strip_separators(mention)
    return iban if iban_check_digits(iban[:2], iban[4:]) == iban[2:4] else None


def _generate_iban(value: str, random: Random, attempt: int) -> str:
    account = _randomize_chars(value[4:], random, attempt)
    return value[:2] + iban_check_digits(value[:2], account) + account


def _parse_phone_number(mention: str) -> str | None:
    return digits if 7 <= len(digits := _strip_separators(mention)) <= 15 else None


def _generate_number(value: str, random: Random, attempt: int) -> str:
    """Generate a number, preserving a leading zero and otherwise avoiding first digits reserved by numbering plans."""
    return ("0" if value[0] == "0" else random.choice("2345678")) + _randomize_chars(
        value[1:], random, attempt
    )


_SECRET_ASSIGNMENT_PATTERN = r"""(?ix) (?: passw(?:or)?d | secret | (?:api|access|secret|private)[_-]?key
                               | token (?<! (?:max|min|num|per|bos|eos|pad|unk)_token ) )
    ["']? [ \t]* (?: [=:] [ \t]* (?: "([^"\s]{4,})" | '([^'\s]{4,})' )
                   | (?: = | [=:] [ \t]* (?=[^\s0-9]{0,64}[0-9]) ) ([^\s"'&,;(]{3,}[^\s"'&,;().]) (?![\w(]) )"""
# Skip any header lines, then match up to the END line regardless of quoting or indentation. If there is no END line,
# match the base64 lines.
_PRIVATE_KEY_PATTERN = r"""(?sx) -----BEGIN[ ][A-Z0-9 ]{0,20}PRIVATE[ ]KEY(?:[ ]BLOCK)?-----
    (?: GAP*+ (?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset): [^\r\n\\]{0,200}+ (?=[\r\n\\]) ){0,8} GAP*+
    (?: ( (?:(?!-----).)*? BASE64 (?<!\\[nrt]) ) GAP*+ -----END
      | ( BASE64{16,} (?: [ \t]*+ (?:\r?\n|(?:\\+r)?\\+n) [ \t]*+ BASE64+ )* ) )"""
_PRIVATE_KEY_PATTERN = _PRIVATE_KEY_PATTERN.replace(
    "GAP", r"(?:[^A-Za-z0-9+/=\\-]|\\+[nrt]?|[+/]{1,2}[ \r\n])"
)
_PRIVATE_KEY_PATTERN = _PRIVATE_KEY_PATTERN.replace("BASE64", "[A-Za-z0-9+/=]")
_BEARER_TOKEN_PATTERN = (
    r"(?a)\b[Bb]earer (?=[^\s0-9]{0,64}[0-9])([\w.~+/-]{15,}[\w~+/-])"
)
_URL_PASSWORD_PATTERN = r"://[^\s:/@]{0,64}:([^\s/@]{1,128})@"
_PHONE_PATTERN = r"""(?ax) (?<![\w+]) (?:
      \+ (?: \d{1,3}[ .-] | [17] | \d\d ) ( (?: \(\d{1,4}\)[ .-]? )? \d{1,12} (?: [ .-]\d{2,8} ){0,4} )
    | ( \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}-\d{3}-\d{4} | \d{3}\.\d{3}\.\d{4}
      | (?<!\d[ ]) [2-9]\d\d[ ][2-9]\d\d[ -]\d{4} (?![ ]\d) ) ) (?!\w)"""
_CARD_PATTERN = r"""(?ax) (?<!\w) (?<!\d\.)
    ( [2-6]\d{3} (?: \d{9,15} | (?:[ ]\d{4}){3} | (?:-\d{4}){3} | [ -]\d{6}[ -]\d{4,5} ) ) (?!\w|\.\d)"""

# In order of precedence: spans matched by one format are masked before the later formats run.
FORMATS = {
    "private_key": PiiFormat(
        ("PRIVATE KEY",),
        re.compile(_PRIVATE_KEY_PATTERN),
        _parse_key_body,
        _randomize_chars,
        _format_key,
    ),
    "access_key": PiiFormat(
        _KEY_PREFIXES,
        re.compile(rf"(?a)(?<![\w-])(?:{'|'.join(_KEY_PREFIXES)})([\w-]{{16,}})"),
        str,
        _generate_secret,
    ),
    "bearer_token": PiiFormat(
        ("Bearer ", "bearer "), re.compile(_BEARER_TOKEN_PATTERN), str, _generate_secret
    ),
    "url_password": PiiFormat(
        ("@",), re.compile(_URL_PASSWORD_PATTERN), str, _generate_secret
    ),
    "secret": PiiFormat(
        ("=", ":"), re.compile(_SECRET_ASSIGNMENT_PATTERN), str, _generate_secret
    ),
    "email": PiiFormat(
        ("@",),
        re.compile(r"(?<![\w.%+-])[.%+-]*(\w[\w.%+-]*@(?:[\w-]+\.)+[^\W\d_]{2,})"),
        str.lower,
        _generate_email,
        lambda surrogate, mention: (
            surrogate.upper() if mention.isupper() else surrogate
        ),
    ),
    "ipv4": PiiFormat(
        _DIGITS,
        re.compile(r"(?a)(?<!\w)(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)"),
        _parse_ip_address,
        _generate_ipv4,
    ),
    "mac_address": PiiFormat(
        (":", "-"),
        re.compile(
            r"(?ai)(?<![\w:-])([0-9a-f]{2}(?:(?::[0-9a-f]{2}){5}|(?:-[0-9a-f]{2}){5}))(?![:-]?\w)"
        ),
        lambda mention: _strip_separators(mention).lower(),
        _generate_mac_address,
        lambda surrogate, mention: _format_like(
            surrogate.upper() if mention.isupper() else surrogate, mention
        ),
    ),
    "ipv6": PiiFormat(
        (":",),
        re.compile(
            r"(?ai)(?<![\w:])([23f][0-9a-f]{3}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})(?!\w)"
        ),
        _parse_ip_address,
        _generate_ipv6,
    ),
    "iban": PiiFormat(
        _DIGITS,
        re.compile(
            r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d[A-Z0-9]{0,2})?)\b"
        ),
        _parse_iban,
        _generate_iban,
        _format_like,
    ),
    "card": PiiFormat(
        _DIGITS,
        re.compile(_CARD_PATTERN),
        _parse_card_number,
        _generate_card_number,
        _format_like,
    ),
    "ssn": PiiFormat(
        _DIGITS,
        re.compile(r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])"),
        _strip_separators,
        _generate_number,
        _format_like,
    ),
    "phone": PiiFormat(
        _DIGITS,
        re.compile(_PHONE_PATTERN),
        _parse_phone_number,
        _generate_number,
        _format_like,
    ),
}
