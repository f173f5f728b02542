"""Word lists for detecting and pseudonymizing person and street names."""

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Angela Anna Barbara Camille Carmen Catherine Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria
        María Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David François
        George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew
        Michael Miguel Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William
        Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Phrases that precede a name, matched case-insensitively.
INTRODUCTIONS = (
    "her name is, his name is, ich heiße, je m'appelle, me llamo, mein Name ist, mi nombre es, "
    "my name is, меня зовут"
).split(", ")

# Particles within person or street names. These are never replaced.
PARTICLES = "bin da de del den der des di du ibn la le ten van von zu".split()

# Street types that follow the name, form a compound with it, or precede it. Also never replaced.
STREET_SUFFIX_WORDS = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street".split()
STREET_COMPOUND_SUFFIXES = "allee gasse platz strasse straße weg".split()
STREET_PREFIX_WORDS = "avenida avenue boulevard calle impasse paseo rue".split()

# Name suffixes that indicate gender and are therefore preserved in the surrogate.
GENDERED_SUFFIXES = (
    "a dóttir ová ska ski son ев ева ин ина ов ова ская ский ας ης ος ου".split()
)

# Vowels and consonants by script. Each letter is replaced by one from the same class.
LETTER_CLASSES = {
    "Latin": ("aeiou", "bcdfghjklmnpqrstvwxyz"),
    "Cyrillic": ("аеиоуыэюя", "бвгджзклмнпрстфхцчш"),
    "Greek": ("αεηιουω", "βγδζθκλμνξπρτφχψ"),
}
ACCENTED_VOWELS = "àáâãäåèéêëìíîïòóôõöøùúûüёάέήίόύώ"
