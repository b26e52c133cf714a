"""Fixed business values of the invoice-triage domain.

Values here must stay exactly as the business defined them: they decide
which labels match, which texts count as empty and which words are dropped.
"""

from __future__ import annotations

# Text values that mean "no value" in the exported sheets (exact,
# case-sensitive whole-value match, checked before trimming).
NULL_LIKE = ["", " ", "-", "_", "n/a", "na", "nan", "None"]

# The 17 canonical actions in the business list order (list_position 1..17).
CANONICAL_ACTIONS = [
    "Rechnungsprüfung",
    "Beibringung Liefer-/Leistungsnachweis (vorgelagert)",
    "Beibringung Liefer-/Leistungsnachweis (nachgelagert)",
    "Beibringung Auftrag/Bestellung/Vertrag (vorgelagert)",
    "Beibringung Auftrag/Bestellung/Vertrag (nachgelagert)",
    "telefonische Rechnungsbestätigung (vorgelagert)",
    "telefonische Rechnungsbestätigung (nachgelagert)",
    "telefonische Lieferbestätigung (vorgelagert)",
    "telefonische Lieferbestätigung (nachgelagert)",
    "schriftliche Saldenbestätigung (vorgelagert)",
    "schriftliche Saldenbestätigung (nachgelagert)",
    "telefonische Saldenbestätigung (nachgelagert)",
    "schriftliche Rechnungsbestätigung beim DEB (vorgelagert)",
    "schriftliche Rechnungsbestätigung beim DEB (nachgelagert)",
    "Freigabe gemäß Kompetenzkatalog",
    "nur zur Belegerfassung",
    "Gutschriftsverfahren",
]

# Label used when an action text matches none of the canonical actions.
UNKNOWN_ACTION = "Unbekannt"

# Label of the credit-note procedure counted by the history features.
CREDIT_NOTE_ACTION = "Gutschriftsverfahren"

# Texts that mark a flag as set (after trim and lower-case).
TRUTHY_FLAGS = ["x", "ja", "true", "1", "yes"]

# Traffic-light names and their codes.
LIGHT_NAMES = {"grün": 1, "gruen": 1, "gelb": 2, "rot": 3}

# German stop words removed from notes text (181 words).
GERMAN_STOPWORDS = [
    "aber", "alle", "allem", "allen", "aller", "alles", "als", "also", "am", "an",
    "ander", "andere", "anderen", "anderer", "anderes", "andern", "andernfalls",
    "auch", "auf", "aus", "bei", "beim", "bin", "bis", "bist", "da", "dadurch",
    "daher", "damit", "dann", "der", "den", "des", "dem", "die", "das", "dass",
    "dazu", "dein", "deine", "demnach", "denn", "derer", "deren", "dessen", "doch",
    "dort", "du", "durch", "ein", "eine", "einem", "einen", "einer", "eines", "er",
    "es", "etwa", "euch", "für", "gegen", "hab", "haben", "hat", "hatte", "hatten",
    "hier", "hin", "hinter", "ich", "ihm", "ihn", "ihr", "ihre", "ihrem", "ihren",
    "ihrer", "ihres", "im", "in", "ins", "ist", "ja", "jede", "jedem", "jeden",
    "jeder", "jedes", "jener", "jenes", "jetzt", "kann", "kein", "keine", "keinem",
    "keinen", "keiner", "keines", "können", "könnte", "machen", "man", "manche",
    "manchem", "manchen", "mancher", "manches", "mehr", "mein", "meine", "mit",
    "nach", "nicht", "nichts", "noch", "nun", "nur", "ob", "oder", "ohne", "sehr",
    "sein", "seine", "seinem", "seinen", "seiner", "seines", "selbst", "sich", "sie",
    "sind", "so", "solche", "solchem", "solchen", "solcher", "solches", "soll",
    "sollen", "sollte", "sondern", "sonst", "über", "um", "und", "uns", "unser",
    "unsere", "unter", "viel", "vom", "von", "vor", "wann", "warum", "was", "weg",
    "weil", "weiter", "welche", "welchem", "welchen", "welcher", "welches", "wenn",
    "wer", "werde", "werden", "wie", "wieder", "wird", "wäre", "wo", "wollen",
    "wollte", "würde", "würden", "zu", "zum", "zur", "zwischen",
]

# Column roles of the invoice sheet (normalized header names).
AMOUNT_COL = "betrag"
ISSUE_COL = "belegdatum"
DUE_COL = "faellig"
DATE_COLS = ["belegdatum", "faellig", "datum"]
CATEGORICAL_COLS = ["land", "buk", "debitor", "ampel", "negativ"]
TEXT_COLS = ["deb_name", "massnahme_2025", "hinweise"]
TARGET_COL = "massnahme_2025"
RESPONSE_COL = "rueckmeldung_erhalten"

# Column names whose values are masked in shareable copies.
SENSITIVE_KEYWORDS = ["betrag", "amount", "name", "debitor"]
MASK_TOKEN = "***MASKED***"

# German calendar names.
WEEKDAYS_DE = ["Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag", "Sonntag"]
MONTHS_DE = [
    "Januar", "Februar", "März", "April", "Mai", "Juni",
    "Juli", "August", "September", "Oktober", "November", "Dezember",
]
