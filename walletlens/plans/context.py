"""Shared inputs of one job run: raw tables, parameters, and memoised intermediates.

Operators are plain functions; ``Run`` wires them to the raw tables so that every
intermediate (registry, owners, caps, labels, ...) is built once per run and the
same DataFrame object is reused by every consumer, letting Spark reuse exchanges.
Intermediates that later jobs read are published to the table store by the jobs
that own them.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.functions.timecut import chain_cutoff, from_cutoff
from walletlens.operators import attributes as attr
from walletlens.operators import audiences as aud
from walletlens.operators import events as ev
from walletlens.operators import flows as fl
from walletlens.operators import labels as lb
from walletlens.operators import prices as pr
from walletlens.operators import profile as pf
from walletlens.operators import scores as sc
from walletlens.operators import tokens as tk
from walletlens.sources.store import TableStore
from walletlens.sources.tables import TRANSFER_KEY, WalletTables

DOLLAR_COINS = ["DAI", "USDC", "USDT"]


class Run:
    """One run of the wallet models over the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of=None, store: TableStore | None = None,
                 materialize: bool = True):
        self.spark = spark
        self.t = WalletTables(spark, root)
        self.as_of = as_of
        self.store = store or TableStore(spark)
        self.materialize = materialize
        self._cuts: dict = {}
        self._since: dict = {}
        self._shared: set[str] = set()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a shared intermediate once and hand out the written copy.

        The label, score and audience models fan in from a dozen upstream models;
        without a written boundary every consumer would replan (and rescan) the
        whole tree, and a lost executor would recompute it from the raw tables.
        """
        if not self.materialize:
            return df
        return self.store.publish(f"runs/{self.run_id}/{name}", df)

    def share(self, *names: str) -> None:
        """Write these models once for all models of the run that are built afterwards."""
        for name in names:
            if name not in self._shared:
                self._shared.add(name)
                self.__dict__[name] = self.keep(name, getattr(self, name))

    @cached_property
    def run_id(self) -> str:
        return uuid.uuid4().hex

    # Parameters and lists --------------------------------------------------
    def cutoff(self, days: int | None) -> DataFrame | None:
        if days not in self._cuts:
            self._cuts[days] = chain_cutoff(self.t.blocks, days, self.as_of)
        return self._cuts[days]

    def _recent(self, name: str, days: int | None) -> DataFrame:
        """Rows of a raw table from the cutoff block on, copies included."""
        if days is None:
            return self.t.raw(name)
        if days not in self._since:
            self._since[days] = from_cutoff(self.cutoff(days))
        return self.t.raw(name).where(self._since[days])

    # Copies of a record are identical, so filters may come first; only what they leave is shuffled.
    def transfers(self, days: int | None, tokens: DataFrame | None = None) -> DataFrame:
        """Distinct transfers of the last ``days``, of ``tokens`` (``chain``, ``token_address``) if given."""
        rows = self._recent("token_transfers", days)
        if tokens is not None:
            rows = rows.join(tokens.select("chain", "token_address").distinct(), ["chain", "token_address"],
                             "left_semi")
        return rows.dropDuplicates(TRANSFER_KEY)

    def transactions(self, days: int | None) -> DataFrame:
        """Distinct transactions of the last ``days``."""
        return self._recent("chain_txs", days).dropDuplicates(["chain", "hash"])

    def traces(self, days: int | None) -> DataFrame:
        """Distinct traces of the last ``days``."""
        return self._recent("traces", days).dropDuplicates(["chain", "trace_id"])

    @cached_property
    def blacklist(self) -> DataFrame:
        return self.t.chain_addresses("blacklist")

    @cached_property
    def contract_set(self) -> DataFrame:
        return self.t.contract_addresses()

    def stablecoins(self, names=None) -> DataFrame:
        rows = self.t.address_list("stablecoin")
        if names:
            rows = rows.where(F.col("name").isin(list(names)))
        return rows.select("chain", F.col("address").alias("token_address"), "name", "decimals").distinct()

    # Prices ----------------------------------------------------------------
    @cached_property
    def eth_price(self) -> DataFrame:
        return pr.eth_price(self.t.price_ticks)

    # Ownership -------------------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return tk.contract_registry(self.t.contracts)

    @cached_property
    def owners(self) -> DataFrame:
        return self.keep("owners", tk.nft_owners(self.t.token_transfers, self.registry, self.blacklist))

    @cached_property
    def personal(self) -> DataFrame:
        return tk.personal_holdings(self.owners, self.contract_set)

    @cached_property
    def multi_nfts(self) -> DataFrame:
        return tk.multi_token_nfts(self.t.distinct_multi_transfers(), self.registry)

    @cached_property
    def holdings(self) -> DataFrame:
        return self.keep("holdings", tk.all_holdings(self.owners, self.multi_nfts))

    @cached_property
    def payments(self) -> DataFrame:
        return tk.payment_transactions(self._recent("token_transfers", 90), self.stablecoins().select(
            "chain", F.col("token_address").alias("address"), "name"), self.cutoff(90))

    @cached_property
    def trades(self) -> DataFrame:
        return tk.nft_trades(self._recent("token_transfers", 90), self._recent("chain_txs", 90), self.registry,
                             self.payments, self.cutoff(90))

    # Flows -----------------------------------------------------------------
    def token_flows(self, days: int | None = 30) -> DataFrame:
        coins = self.stablecoins().select("chain", "token_address")
        return fl.token_flows(self.transfers(days, coins), coins, self.cutoff(days))

    def native_transfers(self, days: int | None = 30) -> DataFrame:
        return fl.native_transfers(self.traces(days), self.cutoff(days))

    def native_totals(self, days: int | None = 30) -> DataFrame:
        flows = fl.native_flows(self.native_transfers(days))
        paid = fl.fees_paid(self.transactions(days), self.cutoff(days))
        earned = fl.fees_earned(self.transactions(days), self.t.distinct_blocks(), self.cutoff(days))
        return fl.native_totals(flows, paid, earned)

    @cached_property
    def usd_volume(self) -> DataFrame:
        coins = self.stablecoins(DOLLAR_COINS)
        flows = fl.token_flows(self.transfers(30, coins), coins.select("chain", "token_address"),
                               self.cutoff(30))
        return fl.usd_volume(flows, coins, self.native_totals(30), self.eth_price)

    @cached_property
    def stable_balances(self) -> DataFrame:
        coins = self.stablecoins(DOLLAR_COINS)
        return fl.stablecoin_balances(self.transfers(None, coins), coins)

    @cached_property
    def native_wei(self) -> DataFrame:
        return fl.native_balances(self.t.address_list("native_balance"))

    @cached_property
    def caps(self) -> DataFrame:
        return self.keep("caps", fl.wallet_usd_cap(self.stable_balances, self.native_wei, self.eth_price))

    # Attributes ------------------------------------------------------------
    @cached_property
    def first_seen(self) -> DataFrame:
        return attr.first_seen(self.t.chain_txs, self.t.distinct_blocks())

    @cached_property
    def tx_count(self) -> DataFrame:
        return attr.tx_count(self.t.chain_txs)

    @cached_property
    def recent_tx(self) -> DataFrame:
        return attr.recent_tx_count(self._recent("chain_txs", 30), self.cutoff(30))

    @cached_property
    def nft_counts(self) -> DataFrame:
        return attr.nft_counts(self.holdings)

    @cached_property
    def whitelist_activity(self) -> DataFrame:
        return attr.whitelist_activity(self.t.token_transfers, self.t.chain_addresses("whitelist"),
                                       self.t.chain_addresses("member"))

    @cached_property
    def receivers(self) -> DataFrame:
        return attr.receivers(self.t.chain_txs)

    @cached_property
    def last_outgoing(self) -> DataFrame:
        return attr.last_outgoing(self.t.chain_txs, self.t.token_transfers)

    @cached_property
    def ens(self) -> DataFrame:
        return attr.ens_names(self.t.address_list("ens_name"))

    @cached_property
    def emails(self) -> DataFrame:
        return attr.emails(self.t.address_list("user_email"))

    @cached_property
    def profiles(self) -> DataFrame:
        return attr.social_profiles(self.t.wallet_meta, self.t.address_list("banned_handle"))

    @cached_property
    def last_events(self) -> DataFrame:
        return ev.wallet_last_events(self.t.tracker_events)

    # Scores and labels -----------------------------------------------------
    @cached_property
    def scores(self) -> DataFrame:
        return self.keep("scores", sc.interest_scores(
            self.t.token_transfers,
            self.t.address_list("signal"),
            self.contract_set,
            self.blacklist,
            self.t.address_list("score_blacklist").select("chain", "list_id", "address").distinct(),
            sc.bounds_frame(self.spark),
        ))

    @cached_property
    def culture(self) -> DataFrame:
        return self.keep("culture", sc.culture_score(self.scores, self.blacklist))

    @cached_property
    def audience_labels(self) -> DataFrame:
        return lb.audience_labels(self.scores)

    @cached_property
    def influencers(self) -> DataFrame:
        return lb.label_influencer(self.profiles)

    @cached_property
    def hunter_candidates(self) -> DataFrame:
        return lb.hunter_candidates(self.t.token_transfers, self.registry, self.contract_set)

    @cached_property
    def hunters(self) -> DataFrame:
        return lb.label_hunter(self.hunter_candidates, self.caps, self.influencers)

    @cached_property
    def nonhuman(self) -> DataFrame:
        return lb.label_nonhuman(self.t.chain_txs, self.nft_counts, self.audience_labels,
                                 self.profiles)

    @cached_property
    def labels(self) -> DataFrame:
        self.share("nft_counts", "last_outgoing", "profiles")
        return self.keep("labels", lb.wallet_labels(
            lb.label_whale(self.caps),
            self.nonhuman,
            lb.label_voter(self.t.votes),
            self.influencers,
            self.hunters,
            lb.label_nft_trader(self.trades, self.contract_set),
            lb.label_passive(self.receivers, self.last_outgoing),
            lb.label_zombie(self.last_outgoing, self.cutoff(365)),
            self.audience_labels,
        ))

    @cached_property
    def label_scores(self) -> DataFrame:
        return sc.label_audiences(self.labels)

    # Audiences -------------------------------------------------------------
    @cached_property
    def claims(self) -> DataFrame:
        return self.t.address_list("claim").select("chain", "address", "is_fungible").distinct()

    @cached_property
    def claimed_owners(self) -> DataFrame:
        """NFT owners for claims: the run's whole ownership table if it has one, else worked out for claimed contracts only."""
        if "owners" in self.__dict__:
            return self.owners
        moved = self.t.token_transfers.join(aud.claimed_contracts(self.claims, False), ["chain", "token_address"], "left_semi")
        return tk.nft_owners(moved, self.registry, self.blacklist)

    @cached_property
    def claimed(self) -> DataFrame:
        return self.keep("claimed", aud.all_claimed(
            aud.claimed_fungible(self.transfers(None, aud.claimed_contracts(self.claims, True)), self.claims, self.contract_set, self.blacklist),
            aud.claimed_nft(self.claimed_owners, self.claims, self.contract_set, self.blacklist),
            aud.claimed_multi_token(self.t.distinct_multi_transfers(), self.claims, self.contract_set,
                                    self.blacklist),
        ))

    @cached_property
    def audiences(self) -> DataFrame:
        all_scores = self.scores.unionByName(self.culture).unionByName(self.label_scores)
        return self.keep("audiences", aud.all_audiences(all_scores, self.claimed, self.last_events,
                                                        self.t.address_list("fixed_list")))

    # Profiles ----------------------------------------------------------------
    @cached_property
    def tracked(self) -> DataFrame:
        return pf.tracked_wallets(self.owners, self.last_events, self.audiences)

    @cached_property
    def profile(self) -> DataFrame:
        return self.keep("profile", pf.wallet_profile(
            self.tracked, self.first_seen, self.caps, self.nft_counts, self.tx_count, self.recent_tx,
            self.usd_volume, self.labels, self.whitelist_activity, self.ens, self.emails, self.profiles,
        ))

    @cached_property
    def ranks(self) -> DataFrame:
        return pf.wallet_rank(self.profile, self.as_of)
