"""Sound and faulty ticket records are divided into two tables that together hold each record once."""

from compare import normalise
from conftest import data_dir
from ticketlens.plans.quality import check_tickets
from ticketlens.sources.tables import TICKET_COLUMNS, read_precincts, read_tickets


def plain(df):
    return normalise(df.select(*TICKET_COLUMNS).collect())


def test_every_record_is_sound_or_faulty(spark, scratch):
    tickets = read_tickets(spark, data_dir("odd"))
    sound, faulty = check_tickets(tickets, read_precincts(spark, data_dir("odd")), f"{scratch}/checked")
    assert sound.columns == list(TICKET_COLUMNS) and sound.count() > 0 and faulty.where("size(bad_columns) = 0").isEmpty()
    assert plain(sound.unionByName(faulty.select(*TICKET_COLUMNS))) == plain(tickets.distinct())


def test_no_records(spark, scratch):
    tickets = read_tickets(spark, data_dir("odd")).limit(0)
    sound, faulty = check_tickets(tickets, read_precincts(spark, data_dir("odd")), f"{scratch}/checked")
    assert sound.isEmpty() and faulty.isEmpty()
