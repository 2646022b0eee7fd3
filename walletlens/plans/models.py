"""Jobs over the raw tables under ``root``: one function per model, ``(spark, root) -> DataFrame``.

Each job builds a ``Run`` and returns the model's DataFrame. Jobs whose result is
read by later jobs also publish it to the table store and return the published
copy (ownership, caps, labels, scores, collection tables, the profile).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.functions.timecut import after_cutoff
from walletlens.functions.timecut import block_cutoffs as _block_cutoffs
from walletlens.operators import attributes as attr
from walletlens.operators import audiences as aud
from walletlens.operators import events as ev
from walletlens.operators import flows as fl
from walletlens.operators import growth as gr
from walletlens.operators import labels as lb
from walletlens.operators import market, owners
from walletlens.operators import overlap as ov
from walletlens.operators import prices as pr
from walletlens.operators import profile as pf
from walletlens.operators import reports as rp
from walletlens.operators import scores as sc
from walletlens.operators import similarity as sim
from walletlens.operators import tokens as tk
from walletlens.plans.claims import claim_rows
from walletlens.plans.context import Run
from walletlens.sources.loaded import LoadedTables
from walletlens.sources.sinks import address_messages, publish_messages


# Time and prices ---------------------------------------------------------------
def block_cutoffs(spark: SparkSession, root: str, days=(30, 90, 365), as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return _block_cutoffs(r.t.blocks, list(days), as_of)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return pr.latest_prices(Run(spark, root).t.price_ticks)


def status_dictionary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return pr.status_dictionary(r.t.blocks, r.t.price_ticks, as_of)


def native_usd_by_tx(spark: SparkSession, root: str, days: int = 90, as_of=None) -> DataFrame:
    """Dollar volume of Ethereum transactions moving native coin, at the latest ETH price.

    ``price * wei / 10^18`` is computed as the integer ``wei * price * 10^8`` and
    rounded half to even at 10^24, so no step rounds twice.
    """
    r = Run(spark, root, as_of)
    txs = r.transactions(days).where((F.col("chain") == "ethereum") & (F.col("value") > 0))
    recent = after_cutoff(txs.select("chain", "hash", "value", "block_number"), r.cutoff(days), inclusive=True)
    p8 = r.eth_price.select(F.lit("ethereum").alias("chain"),
                            (F.col("eth_price") * F.lit(100000000)).cast("decimal(38,0)").alias("_p8"))
    n = (F.col("value").cast("decimal(38,0)") * F.col("_p8")).cast("decimal(38,0)")
    unit = F.lit(str(10**24)).cast("decimal(25,0)")
    rem = F.pmod(n, unit)
    q = ((n - rem) / unit).cast("decimal(38,0)")
    half = F.lit(str(5 * 10**23)).cast("decimal(25,0)")
    up = (rem > half) | ((rem == half) & (F.pmod(q, F.lit(2)) == 1))
    cents = q + F.when(up, 1).otherwise(0)
    return recent.join(F.broadcast(p8), "chain").select(
        F.col("hash").alias("tx_hash"), (cents / F.lit(100)).cast("decimal(38,2)").alias("volume")
    )


# Ownership ---------------------------------------------------------------------
def contract_registry(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).registry


def nft_owners(spark: SparkSession, root: str) -> DataFrame:
    """Current NFT owners, published as the ownership table for later jobs."""
    r = Run(spark, root)
    return r.store.publish("nft_owners", r.owners)


def personal_holdings(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).personal


def multi_token_balances(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return tk.multi_token_balances(r.t.distinct_multi_transfers(), r.registry)


def multi_token_nfts(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).multi_nfts


def all_holdings(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).holdings


def nft_holder_pairs(spark: SparkSession, root: str) -> DataFrame:
    return tk.nft_holder_pairs(Run(spark, root).holdings)


def fungible_balances(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    tokens = tk.tokens_where(r.registry, F.col("is_erc20") == F.lit(True))
    return tk.fungible_balances(r.transfers(None, tokens), r.registry)


def payment_transactions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).payments


def nft_trades(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).trades


def collection_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily market history of every ERC-721 collection since its first sale."""
    r = Run(spark, root)
    nfts = tk.tokens_where(r.registry, F.col("is_erc721") == F.lit(True))
    coins = r.stablecoins(["USDC", "USDT"])
    return market.collection_sales(r.transfers(None, nfts), r.t.distinct_transactions(), r.transfers(None, coins), coins,
                                   r.t.price_ticks)


# Flows -------------------------------------------------------------------------
def token_flows(spark: SparkSession, root: str, days: int | None = 30, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).token_flows(days)


def native_transfers(spark: SparkSession, root: str, days: int | None = 30, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).native_transfers(days)


def native_flows(spark: SparkSession, root: str, days: int | None = 30, as_of=None) -> DataFrame:
    return fl.native_flows(Run(spark, root, as_of).native_transfers(days))


def fees_paid(spark: SparkSession, root: str, days: int | None = 30, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return fl.fees_paid(r.transactions(days), r.cutoff(days))


def fees_earned(spark: SparkSession, root: str, days: int | None = 30, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return fl.fees_earned(r.transactions(days), r.t.distinct_blocks(), r.cutoff(days))


def native_totals(spark: SparkSession, root: str, days: int | None = 30, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).native_totals(days)


def trace_volume_by_tx(spark: SparkSession, root: str, days: int = 30, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return fl.trace_volume_by_tx(r.traces(days), r.cutoff(days))


def usd_volume(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).usd_volume


def stablecoin_balances(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).stable_balances


def native_balance_usd(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return fl.native_balance_usd(r.t.address_list("native_balance"), r.eth_price)


def wallet_usd_cap(spark: SparkSession, root: str) -> DataFrame:
    """Whole-dollar caps, published for labels, reports and profiles."""
    r = Run(spark, root)
    return r.store.publish("wallet_usd_cap", r.caps)


# Attributes --------------------------------------------------------------------
def first_seen(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).first_seen


def tx_count(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).tx_count


def recent_tx_count(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).recent_tx


def nft_counts(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).nft_counts


def nft_counts_by_standard(spark: SparkSession, root: str) -> DataFrame:
    return attr.nft_counts_by_standard(Run(spark, root).holdings)


def whitelist_activity(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).whitelist_activity


def receivers(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).receivers


def last_outgoing(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).last_outgoing


def ens_names(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).ens


def emails(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).emails


def social_profiles(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).profiles


# People ------------------------------------------------------------------------
def funding_origins(spark: SparkSession, root: str) -> DataFrame:
    """Where every wallet's first money came from; wallets of one owner often share an origin."""
    r = Run(spark, root)
    return owners.funding_origins(r.t.chain_txs, r.contract_set, r.blacklist)


def wallet_identities(spark: SparkSession, root: str) -> DataFrame:
    """Wallets grouped into persons, so that audiences can be counted in people."""
    r = Run(spark, root)
    return owners.wallet_identities(r.t.address_list("user_email"), r.profiles)


# Events ------------------------------------------------------------------------
def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.daily_event_counts(Run(spark, root).t.tracker_events)


def event_sources(spark: SparkSession, root: str) -> DataFrame:
    return ev.event_sources(Run(spark, root).t.tracker_events)


def wallet_last_events(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).last_events


# Labels ------------------------------------------------------------------------
def label_whale(spark: SparkSession, root: str) -> DataFrame:
    return lb.label_whale(Run(spark, root).caps)


def label_voter(spark: SparkSession, root: str) -> DataFrame:
    return lb.label_voter(Run(spark, root).t.votes)


def label_influencer(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).influencers


def hunter_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).hunter_candidates


def label_hunter(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).hunters


def label_nonhuman(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).nonhuman


def label_nft_trader(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return lb.label_nft_trader(r.trades, r.contract_set)


def label_passive(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return lb.label_passive(r.receivers, r.last_outgoing)


def label_zombie(spark: SparkSession, root: str, days: int = 365, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return lb.label_zombie(r.last_outgoing, r.cutoff(days))


def audience_labels(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).audience_labels


def wallet_labels(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All labels per wallet and chain, published for profiles and label audiences."""
    r = Run(spark, root, as_of)
    return r.store.publish("wallet_labels", r.labels)


# Scores and audiences ------------------------------------------------------------
def interest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Passed interest scores; each computed score's slice of the score table is replaced."""
    r = Run(spark, root)
    fresh = r.scores
    computed = sorted({s for m in sc.SCORE_BOUNDS.values() for s in m})
    table = r.store.replace_slice("scores", fresh, ~F.col("score_id").isin(computed))
    return table.where(F.col("score_id").isin(computed))


def culture_score(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    table = r.store.replace_slice("scores", r.culture, F.col("score_id") != "culture_score")
    return table.where(F.col("score_id") == "culture_score")


def label_audiences(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    table = r.store.replace_slice("scores", r.label_scores, ~F.col("score_id").startswith("label:"))
    return table.where(F.col("score_id").startswith("label:"))


def claimed_fungible(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return aud.claimed_fungible(r.transfers(None, aud.claimed_contracts(r.claims, True)), r.claims, r.contract_set, r.blacklist)


def claimed_nft(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return aud.claimed_nft(r.owners, r.claims, r.contract_set, r.blacklist)


def claimed_multi_token(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return aud.claimed_multi_token(r.t.distinct_multi_transfers(), r.claims, r.contract_set, r.blacklist)


def all_claimed(spark: SparkSession, root: str) -> DataFrame:
    """All claimed audiences; the serving export (upper-case chain, binary wallet) is published too."""
    r = Run(spark, root)
    claimed = r.store.publish("all_claimed", r.claimed)
    r.store.publish("all_claimed_export", aud.claimed_export(claimed))
    return claimed


def single_claimed(spark: SparkSession, root: str, chain: str | None = None, contract: str | None = None,
                   is_fungible: bool | None = None) -> DataFrame:
    """Holders of one claimed contract; by default the first claim of the claim list."""
    r = Run(spark, root)
    if contract is None:
        first = r.claims.dropna(subset=["chain", "address"]).orderBy("chain", "address").first()
        chain, contract, is_fungible = first["chain"], first["address"], bool(first["is_fungible"])
    return aud.single_claimed(r.t.token_transfers, chain, contract, bool(is_fungible), r.contract_set,
                              r.blacklist)


def validate_claims(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return aud.validate_claims(r.t.address_list("claim_request"), r.contract_set,
                               r.t.address_list("claim").select("chain", "address"))


OWN_PARTITION_ROWS = 150_000


def on_demand_audience(spark: SparkSession, root: str, own_partition_rows: int = OWN_PARTITION_ROWS,
                       into: LoadedTables | None = None) -> DataFrame:
    """Serve new claim requests: validate, register, build every holder list, export.

    Accepted requests become claims in the loaded tables ``into`` (by default new ones
    over ``root``), where later runs and all models see them. Rejections are published; each
    accepted request's holder list is counted, lists above ``own_partition_rows``
    are written to a partition of their own and the rest share one, so a serving
    store can load or drop a large audience without touching the others.
    """
    loaded = into or LoadedTables.create(spark, root)
    r = Run(spark, loaded.folder)
    requests = r.t.address_list("claim_request")
    checked = r.store.publish("claim_checks", validate_claims(spark, loaded.folder))
    accepted = checked.where(F.col("reject_reason").isNull()).join(
        requests.select(F.col("list_id").alias("request_id"), "is_fungible", "added_at"), "request_id"
    )
    holders = aud.requested_holders(r.t.token_transfers, requests, checked, r.contract_set, r.blacklist)
    holders = r.keep("on_demand_holders", holders)
    sizes = holders.groupBy("request_id").agg(F.count("*").alias("holders"))
    r.store.publish("on_demand_holder_counts", sizes)
    part = F.when(F.col("holders") > own_partition_rows, F.col("request_id")).otherwise(F.lit("shared"))
    r.store.publish("on_demand_export", holders.join(sizes, "request_id").withColumn("list_part", part)
                    .drop("holders"), partition_by=["list_part"])
    loaded.append({"address_lists": claim_rows(accepted).distinct()})
    return holders


def all_audiences(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).audiences


def audience_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return rp.audience_report(r.audiences, r.profile, r.ranks)


def audience_growth(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Holders, newcomers and leavers of every claimed contract, week by week."""
    r = Run(spark, root, as_of)
    weeks = gr.block_weeks(r.t.blocks, as_of)
    fungible, single = aud.claimed_contracts(r.claims, True), aud.claimed_contracts(r.claims, False)
    nfts = single.join(tk.tokens_where(r.registry, F.col("is_erc20") == F.lit(False)), ["chain", "token_address"], "left_semi")
    changes = gr.amount_changes(gr.dated(r.transfers(None, fungible), weeks), []).unionByName(
        gr.owner_changes(gr.dated(r.transfers(None, nfts), weeks))).unionByName(
        gr.amount_changes(gr.dated(aud.claimed_items(r.t.distinct_multi_transfers(), r.claims), weeks), ["token_id"]))
    return gr.weekly_growth(aud.only_people(changes, r.contract_set, r.blacklist), as_of)


# Collections -------------------------------------------------------------------
def collection_totals(spark: SparkSession, root: str) -> DataFrame:
    return ov.collection_totals(Run(spark, root).personal)


def top_coheld(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    return ov.top_coheld(Run(spark, root).personal, k)


def notable_coheld(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return ov.notable_coheld(r.personal, r.t.chain_addresses("whitelist"))


def audience_collections(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return ov.audience_collections(r.audiences, r.owners)


def top_collections(spark: SparkSession, root: str, k: int = 25, as_of=None) -> DataFrame:
    """Top collections per audience with totals, published for serving."""
    r = Run(spark, root, as_of)
    out = ov.top_collections(ov.top_coheld(r.personal, k), ov.audience_collections(r.audiences, r.owners),
                             ov.collection_totals(r.personal))
    return r.store.publish("top_collections", out)


def top_notable_collections(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    wl = r.t.chain_addresses("whitelist")
    return ov.top_notable_collections(ov.notable_coheld(r.personal, wl),
                                      ov.audience_collections(r.audiences, r.owners), wl,
                                      ov.collection_totals(r.personal))


# Profiles ----------------------------------------------------------------------
def tracked_wallets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).tracked


def wallet_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The cross-chain profile, published whole (a new version, then the pointer switch)."""
    r = Run(spark, root, as_of)
    return r.store.publish("wallet_profile", r.profile)


def wallet_rank(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Run(spark, root, as_of).ranks


def segment_page(spark: SparkSession, root: str, sort: str = "wallet_rank", descending: bool = True,
                 limit: int = 100, offset: int = 0, label: str | None = None, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return pf.segment_page(r.profile, r.ranks, sort, descending, limit, offset, label)


def wallet_lookup(spark: SparkSession, root: str, terms: list[str] | None = None, as_of=None) -> DataFrame:
    """Lookup by terms; by default the upper-cased ENS names and email addresses on record."""
    r = Run(spark, root, as_of)
    if terms is None:
        names = r.t.address_list("ens_name").select(F.upper("name").alias("term"))
        addrs = r.t.address_list("user_email").select(F.upper("address").alias("term"))
        term_df = names.unionByName(addrs).where(F.col("term").isNotNull()).distinct()
    else:
        term_df = spark.createDataFrame([(t,) for t in terms], "term string")
    return pf.wallet_lookup(r.profile, term_df)


def ranked_batch(spark: SparkSession, root: str, page: int = 0, size: int = 1_000_000, as_of=None) -> DataFrame:
    return pf.ranked_batch(Run(spark, root, as_of).ranks, page, size)


def name_lookup_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Wallets holding an NFT on any chain; each is also published as a message (file sink)."""
    r = Run(spark, root)
    cands = pf.name_lookup_candidates(r.nft_counts)
    publish_messages(address_messages(cands), path=r.store.scratch("name_lookup_messages"))
    return cands


def wallet_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return pf.wallet_features(r.profile, r.ranks)


def similar_wallets(spark: SparkSession, root: str, k: int = 10, as_of=None) -> DataFrame:
    """Exact k nearest wallets of every profile wallet by feature distance."""
    return sim.nearest_wallets(wallet_features(spark, root, as_of), k=k, exact=True)


def similar_wallets_approx(spark: SparkSession, root: str, k: int = 10, as_of=None) -> DataFrame:
    """Approximate k nearest wallets: only vectors of the same block are compared."""
    return sim.nearest_wallets(wallet_features(spark, root, as_of), k=k, exact=False)


# Reports -----------------------------------------------------------------------
def cross_chain_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return rp.cross_chain_totals(r.nft_counts, r.caps, r.recent_tx, r.usd_volume)


def activated_wallets(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    return rp.activated_wallets(r.t.chain_txs, r.t.token_transfers)


def recent_erc20_legs(spark: SparkSession, root: str, days: int = 30, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    erc20 = tk.tokens_where(r.registry, F.col("is_erc20") == F.lit(True))
    return rp.recent_erc20_legs(r.transfers(days), erc20, r.cutoff(days))


def recent_stablecoin_legs(spark: SparkSession, root: str, days: int = 30, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    coins = r.t.address_list("stablecoin").select("chain", "address", "name")
    return rp.recent_stablecoin_legs(r.transfers(days), coins, r.cutoff(days))


def token_holder_counts(spark: SparkSession, root: str) -> DataFrame:
    r = Run(spark, root)
    named = r.t.address_list("named_token")
    moved = r.transfers(None, named.select("chain", F.col("address").alias("token_address")))
    return rp.token_holder_counts(moved, named, r.contract_set)


def largest_collections(spark: SparkSession, root: str, min_holders: int = 100_000, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return rp.largest_collections(r.holdings, r.caps, r.recent_tx, min_holders)


def project_users(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = Run(spark, root, as_of)
    return rp.project_users(r.t.chain_txs, r.t.token_transfers, r.t.address_list("project_call"),
                            r.t.address_list("project_token"), r.cutoff(30))


