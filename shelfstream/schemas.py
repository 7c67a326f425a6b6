"""Table schemas and domain constants.

Column names and actions are in French, as in the libraries' source data: titre (title), auteur (author),
categorie (category), nb_exemplaires (number of copies), bibliotheque (branch), annee (year),
stock_initial (copies owned), stock_actuel (copies on the shelf) and quantite (quantity).
"""

# Declared column types of a catalogue file, in the default column order.
CATALOGUE_TYPES = {
    "isbn": "string",
    "titre": "string",
    "auteur": "string",
    "categorie": "string",
    "date_publication": "date",
    "nb_exemplaires": "int",
    "bibliotheque": "string",
}
CATALOGUE_COLUMNS = tuple(CATALOGUE_TYPES)
RAW_CATALOGUE_SCHEMA = ", ".join(f"{name} string" for name in CATALOGUE_COLUMNS)
BOOK_ATTRIBUTES = ("titre", "auteur", "categorie", "date_publication")

# The two actions that change the stock.
LOAN = "pret"
RETURN = "retour"

# Web desk routes.
BORROW_ROUTE = "emprunter"
RETURN_ROUTE = "retourner"
STOCK_ROUTE = "stock"
BOOK_ROUTE = "livre"
PAGE_ROUTE = "livres"

# Login shared by all anonymous web desk users.
SHARED_LOGIN = "user1"

STOCK_SCHEMA = "isbn string, stock_initial bigint, stock_actuel bigint"
BOOKS_SCHEMA = (
    "isbn string, titre string, auteur string, categorie string, date_publication string, "
    "stock_initial bigint"
)
MOVEMENTS_SCHEMA = (
    "seq bigint, isbn string, action string, login string, quantite int, "
    "event_ts timestamp_ntz, logged_at timestamp_ntz"
)
MESSAGES_SCHEMA = (
    "seq bigint, msg_key string, msg_value string, logged_at timestamp_ntz"
)
RECORDS_SCHEMA = (
    "partition_no int, record_offset bigint, message_id bigint, msg_key string, msg_value string, "
    "logged_at timestamp_ntz"
)
SUBMISSIONS_SCHEMA = "submission_id bigint, received_at timestamp_ntz, body string"
DESK_REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, route string, isbn string, login string, "
    "page_no int, page_size int"
)
DOCUMENTS_SCHEMA = "lang string, text string"
