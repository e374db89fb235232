"""Common personal names and titles, by script and kind."""

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"

# Given names that are also common words or place names are excluded to avoid false positives.
NAMES = {
    (
        "Latin",
        FEMALE,
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima "
    "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Marie Mary "
    "Monika Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula",
    (
        "Latin",
        MALE,
    ): "Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Hans "
    "Jacques James Javier John José Joseph Juan Klaus Lukas Matthew Michael Miguel Paul Peter "
    "Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
    (
        "Latin",
        FAMILY,
    ): "Bauer Bennett Castillo Dubois Fischer Fontaine Foster Girard Hartmann "
    "Herrera Hughes Keller Lambert Moreno Navarro Novak Parker Romano Sullivan Wagner",
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей",
    ("Cyrillic", FAMILY): "Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Соколов",
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Παναγιώτα",
    ("Greek", MALE): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
    ("Greek", FAMILY): "Αγγελόπουλος Βλάχος Γιαννόπουλος Δημόπουλος Σταθόπουλος",
}

# Titles, keyed by the kind assigned to a name between the title and the family name.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа Κυρία",
    MALE: "Mr Herr Herrn Monsieur Señor Sr Господин Κύριος",
    FAMILY: "Dr Prof",
}
# Only these take a full stop. After any other title it ends a sentence, and no name follows.
ABBREVIATED_TITLES = "Mrs Ms Mme Mlle Sra Srta Mr Sr Dr Prof"

# Feminine family name suffixes, and the substitutions that derive feminine forms from `NAMES`.
FEMININE_ENDING = "(?:ова|ева|ина|ая|ου|η|α)$"
FEMININE_FORMS = {"в$": "ва", "ος$": "ου"}


def get_names_by_kind(kind: str) -> list[str]:
    """Return the names of the given kind across all scripts."""
    return [
        name for (_, k), names in NAMES.items() if k == kind for name in names.split()
    ]
