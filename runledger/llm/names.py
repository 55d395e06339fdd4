"""Word lists and alphabets for detecting personal names and generating surrogates."""

# Honorifics that indicate a name. They are not replaced.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Mme",
    "Señor",
    "Señora",
    "Sra",
    "Господин",
    "Госпожа",
    "Κύριος",
    "Κυρία",
)
HAN_TITLES = ("先生", "女士", "小姐")

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice",
        "Anna",
        "Barbara",
        "Camille",
        "Carmen",
        "Claire",
        "Elizabeth",
        "Emily",
        "Emma",
        "Isabel",
        "Jane",
        "Jennifer",
        "Julia",
        "Laura",
        "Linda",
        "Lucía",
        "Maria",
        "Marie",
        "Mary",
        "María",
        "Monika",
        "Olivia",
        "Patricia",
        "Sabine",
        "Sarah",
        "Sophie",
        "Susan",
        "Ursula",
    ),
    ("Latin", "male"): (
        "Andreas",
        "Antonio",
        "Carlos",
        "Charles",
        "Daniel",
        "David",
        "François",
        "George",
        "Hans",
        "Jacques",
        "James",
        "Javier",
        "John",
        "Joseph",
        "José",
        "Juan",
        "Jürgen",
        "Klaus",
        "Luis",
        "Michael",
        "Paul",
        "Peter",
        "Pierre",
        "Richard",
        "Robert",
        "Stefan",
        "Thomas",
        "William",
    ),
    ("Cyrillic", "female"): (
        "Анна",
        "Екатерина",
        "Елена",
        "Ирина",
        "Мария",
        "Наталья",
        "Ольга",
        "Светлана",
        "Татьяна",
    ),
    ("Cyrillic", "male"): (
        "Александр",
        "Алексей",
        "Андрей",
        "Владимир",
        "Дмитрий",
        "Иван",
        "Михаил",
        "Сергей",
    ),
    ("Greek", "female"): (
        "Αικατερίνη",
        "Βασιλική",
        "Δήμητρα",
        "Ελένη",
        "Μαρία",
        "Σοφία",
    ),
    ("Greek", "male"): (
        "Γεώργιος",
        "Δημήτριος",
        "Ιωάννης",
        "Κωνσταντίνος",
        "Νικόλαος",
        "Χρήστος",
    ),
    ("Han", "female"): ("丽娟", "婷婷", "桂英", "玉兰", "秀英", "雅静"),
    ("Han", "male"): ("俊杰", "国强", "建军", "建国", "志强", "浩然"),
}

# Common Chinese family names.
HAN_FAMILY_NAMES = tuple("王李张刘陈杨黄赵吴周")

# Consonants and vowels used to generate synthetic words in each script.
LETTERS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφχ", "αειου"),
    "Latin": ("bdfghklmnprstvz", "aeiou"),
}

# Suffix rules for gendered family names: (pattern for the original name, surrogate suffix).
FAMILY_ENDINGS = (
    ("[ая]$", "нова"),
    (r"\p{IsCyrillic}$", "нов"),
    ("[ςσ]$", "κης"),
    (r"\p{IsGreek}$", "κη"),
    ("$", "n"),
)
