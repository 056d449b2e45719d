"""Word lists for detecting person names and generating surrogates."""

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima
        Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria
        Marie Mary María Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego Edward François George Hans
        Henry Jacques James Javier John Joseph José Juan Jürgen Klaus Louis Lucas Luis Matthew Michael
        Miguel Mohammed Nicolas Oliver Paul Pedro Peter Pierre Richard Robert Thomas William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    """.split(),
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
    """.split(),
    ("Greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that precede a name.
TITLES = "Doña Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Street name suffixes.
STREET_WORDS = "Avenue Boulevard Crescent Lane Road Street Terrace".split()

# Gender-specific surname suffixes.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ski ska ová ος ου ης".split()

# Classes of interchangeable characters: digits, and the vowels and consonants of each script.
CHARACTER_CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
