from builders import entry, pages, taxa

from pelagos.operators.curation import checklist_entries, curate_species, curation_audit, top_species_per_taxon


def test_first_taxon_wins_and_freed_slots_are_not_refilled(spark):
    t = taxa(spark, [(0, "A", "fish", 1), (1, "B", "shark", 2)])
    p = pages(spark, [("A", 0, [entry(1, 50)]), ("B", 0, [entry(1, 90), entry(2, 80), entry(3, 70)])])
    got = {r.aphia_id: (r.display_group, r.taxon_rn) for r in curate_species(checklist_entries(p), t).collect()}
    assert got == {1: ("fish", 1), 2: ("shark", 2)}


def test_ties_keep_response_order_and_null_records_rank_as_zero(spark):
    t = taxa(spark, [(0, "A", "fish", 2)])
    p = pages(spark, [("A", 0, [entry(10, None), entry(11, 5), entry(12, 5)])])
    top = top_species_per_taxon(checklist_entries(p), t).orderBy("rank").collect()
    assert [(r.rank, r.taxon_id) for r in top] == [(1, 11), (2, 12)]


def test_filters_are_exact_and_null_flags_are_false(spark):
    t = taxa(spark, [(0, "A", "fish", 10)])
    p = pages(
        spark,
        [
            (
                "A",
                0,
                [
                    entry(1, 9, status="Accepted"),
                    entry(2, 8, rank="Genus"),
                    entry(3, 7, marine=None, brackish=None),
                    entry(4, 6, marine=False, brackish=True),
                    entry(None, 5),
                ],
            ),
            ("Unlisted", 0, [entry(6, 99)]),
        ],
    )
    kept = {r.aphia_id for r in curate_species(checklist_entries(p), t).collect()}
    assert kept == {4}
    audit = {r.taxon: r for r in curation_audit(checklist_entries(p), t).collect()}
    a = audit["A"]
    assert (a.n_not_accepted, a.n_not_species, a.n_not_marine, a.n_null_id, a.n_kept) == (1, 1, 1, 1, 1)
    assert a.n_entries == 5 and not audit["Unlisted"].configured and audit["Unlisted"].n_kept == 0


def test_page_landed_twice_counts_once_and_pos_uses_skip(spark):
    t = taxa(spark, [(0, "A", "fish", 5)])
    p = pages(spark, [("A", 0, [entry(1, 3)]), ("A", 0, [entry(1, 3)]), ("A", 500, [entry(2, 4)])])
    e = checklist_entries(p).orderBy("pos").collect()
    assert [(r.pos, r.taxon_id) for r in e] == [(0, 1), (500, 2)]
    order = {r.aphia_id: r.order_rn for r in curate_species(checklist_entries(p), t).collect()}
    assert order == {2: 1, 1: 2}
