"""Letters and common given names for the scripts supported by person name detection."""

from __future__ import annotations

from typing import NamedTuple


class Script(NamedTuple):
    """Reference data for the Unicode script `name`. Given names are lowercase and space-separated."""

    name: str
    consonants: str
    vowels: str
    female_names: str
    male_names: str
    female_ending: str
    male_ending: str


LATIN = Script(
    "Latin",
    consonants="bcdfghjklmnprstvwz",
    vowels="aeiou",
    female_names=(
        "alice amanda anna barbara camille carmen charlotte claire claudia elizabeth emily emma "
        "hannah helen isabel jane jennifer jessica julia karen katharina laura linda lisa lucía "
        "margaret maria marie mary maría monika nathalie olivia patricia sarah sofia sophie susan"
    ),
    male_names=(
        "andreas andrew antonio bob carlos charles daniel david françois george hans jacques james "
        "javier john joseph josé juan klaus luis manuel matthew michael miguel nicolas pablo paul "
        "peter philippe pierre richard robert stefan steven thomas william wolfgang"
    ),
    female_ending="na",
    male_ending="no",
)
CYRILLIC = Script(
    "Cyrillic",
    consonants="бвгдзклмнпрстф",
    vowels="аеиоу",
    female_names="анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
    male_names="александр алексей андрей владимир дмитрий иван максим михаил николай павел сергей",
    female_ending="на",
    male_ending="мир",
)
GREEK = Script(
    "Greek",
    consonants="βγδζκλμνπρτφ",
    vowels="αειο",
    female_names="αγγελική αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία",
    male_names="βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος παναγιώτης χρήστος",
    female_ending="νία",
    male_ending="νος",
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)

# Honorifics that precede a name.
FEMALE_TITLES = (
    "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа госпожа Κυρία κυρία".split()
)
MALE_TITLES = "Mr Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος".split()
NEUTRAL_TITLES = "Dr Prof Mx".split()

# Gender-specific surname suffixes.
SURNAME_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης η ας ski ska ová".split()
