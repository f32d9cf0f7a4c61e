"""Schemas for guest and room documents.

Documents and CSV headers use Russian field names. Everything downstream of the readers uses English column names.
"""

from dataclasses import dataclass

from lodgebook.functions.dates import DAY_FIRST_FORMAT, ISO_FORMAT


@dataclass(frozen=True)
class Field:
    """A document field: its name in JSON, its column name and its type.

    For dates, `layout` is the date format. For structs, `members` holds the nested fields.
    """

    name: str
    column: str
    type: str
    layout: str | None = None
    members: tuple["Field", ...] = ()

    @property
    def sql_type(self) -> str:
        return f"struct<{columns_ddl(self.members)}>" if self.members else self.type


def columns_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.column} {field.sql_type}" for field in fields)


# Field names, types and date formats used by upstream producers.
CARD_FIELDS = (
    Field("Фамилия", "last_name", "string"),
    Field("Имя/Отчество", "given_names", "string"),
    Field("Дата рождения", "birth_date", "date", ISO_FORMAT),
    Field("Пол", "sex", "string"),
    Field("Место рождения", "birth_place", "string"),
    Field("Документ, удостоверяющий личность", "id_document", "string"),
    Field("Серия/номер", "id_number", "int"),
    Field("Дата выдачи", "issue_date", "date", DAY_FIRST_FORMAT),
    Field("Код подразделения", "issuer_code", "string"),
    Field("Кем выдан", "issuer", "string"),
    Field("Адрес места жительства (регистрации)", "address", "string"),
)
CARD = Field("карточка_регистрации", "card", "struct", members=CARD_FIELDS)
GUEST_FIELDS = (
    Field("id_клиента", "client_id", "bigint"),
    CARD,
    Field("дата_прибытия", "arrival_date", "date", DAY_FIRST_FORMAT),
    Field("продолжительность_проживания", "duration_days", "int"),
    Field("услуга", "services", "array<string>"),
    Field("id_номера", "room_id", "bigint"),
)
ROOM_FIELDS = (
    Field("описание_номера", "description", "string"),
    Field("стоимость_день", "price_per_day", "int"),
)


@dataclass(frozen=True)
class DocumentType:
    """A document type: its collection name, its body fields and the column that stores the envelope id."""

    name: str
    fields: tuple[Field, ...]
    id_column: str

    @property
    def columns(self) -> list[str]:
        """The id column followed by the body columns."""
        return [self.id_column, *(field.column for field in self.fields)]

    @property
    def ddl(self) -> str:
        return f"{self.id_column} bigint, {columns_ddl(self.fields)}"


# Write order in a store: load number, then position in the source. Jobs only use it as a sort key.
STORE_SEQ_DDL = "seq struct<load int, source_id bigint, item_pos int>"

GUEST = DocumentType("client", GUEST_FIELDS, "envelope_id")
ROOM = DocumentType("room", ROOM_FIELDS, "room_id")
