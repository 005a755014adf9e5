"""Word lists for detecting personal names and generating realistic surrogates."""

from __future__ import annotations

from dataclasses import dataclass

FEMALE, MALE = "female", "male"

# Honorifics, keyed by the gender they imply.
TITLES = {
    FEMALE: "Frau Madame Miss Mme Mrs Ms Señora Sra г-жа госпожа κυρία".split(),
    MALE: "Herr Monsieur Mr Señor Sr г-н господин κύριος".split(),
    None: "Dr Prof".split(),
}


@dataclass(frozen=True)
class Script:
    """A writing script's alphabet, plus its common given names and name suffixes by gender.

    ``female_family`` is a regex matching the feminine form of a family name, if the script's languages have one.
    """

    vowels: str
    consonants: str
    given_names: dict[str, list[str]]
    given_endings: dict[str, str]
    family_endings: dict[str, str]
    female_family: str = "(?!)"


# Keyed by Unicode script name. Given names that are also common words, such as Mark and May, are excluded.
SCRIPTS = {
    "Latin": Script(
        vowels="aeiou",
        consonants="bdfgklmnprstvz",
        given_names={
            FEMALE: """Alice Amanda Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma Fatima
                Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary María Monika Nathalie
                Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula""".split(),
            MALE: """Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier
                John Joseph José Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Paul Peter Philippe
                Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""".split(),
        },
        given_endings={FEMALE: "a", MALE: "o"},
        family_endings={FEMALE: "er", MALE: "er"},
    ),
    "Cyrillic": Script(
        vowels="аеиоу",
        consonants="бвгдзклмнпрст",
        given_names={
            FEMALE: "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
        },
        given_endings={FEMALE: "ина", MALE: "ий"},
        family_endings={FEMALE: "ова", MALE: "ов"},
        female_family="[ая]$",
    ),
    "Greek": Script(
        vowels="αειου",
        consonants="βγδκλμνπρστ",
        given_names={
            FEMALE: "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
            MALE: "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος".split(),
        },
        given_endings={FEMALE: "ία", MALE: "ος"},
        family_endings={FEMALE: "άκη", MALE: "άκης"},
        female_family="[^ς]$",
    ),
}

GENDER_OF_GIVEN_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names
}
GENDER_OF_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
