"""Reference data for international personal data formats."""

MONTHS = "January February March April May June July August September October November December".split()

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Country calling codes by typical national phone number length.
TELEPHONE_COUNTRIES = {
    8: "45 47 65 216 852",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 84 212 213 237 254 351 353 380 420 966 971 972",
    10: "1 7 20 30 44 52 57 63 81 90 91 92 98 234",
    11: "86",
}

# The first and last character of each alphabet, in code point order: digits, Latin, Greek, Cyrillic, Hebrew, Arabic,
# Devanagari, Thai, Hiragana, Katakana, Han and Hangul.
ALPHABETS = [
    *(
        "09",
        "AZ",
        "az",
        "ÀÖ",
        "ØÞ",
        "àö",
        "øþ",
        "Āž",
        "ΑΡ",
        "ΣΩ",
        "αρ",
        "σω",
        "АЯ",
        "ая",
    ),
    *("\u05d0\u05ea", "\u0621\u063a", "\u0641\u064a", "\u0905\u0939", "\u0e01\u0e2e"),
    *("\u3041\u3096", "\u30a1\u30fa", "\u4e00\u9fa5", "\uac00\ud7a3"),
]

# Scripts that are written without spaces between words.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
