"""Reading the ad API with Spark.

``ApiSource`` is a Python data source with one input partition per account, so the paging of different
accounts runs in parallel on the executors while each account's pages are read in order. The transport
(the function that sends one request) is injected, which keeps network access, credentials and API version
out of the library and lets tests replay canned pages.

``lookup_entities`` and ``submit_reports``
call the API once per row from ``mapInPandas`` tasks and return one status per row.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from adlake.functions.shipping import ship_by_value
from adlake.sources.pager import Reply, Transport, page_through

ship_by_value(__name__)

PAGE_SCHEMA = "account_id string, edge string, call int, page_limit int, pos int, item string, error string"

# Default page sizes: ad sets come back in pages of 500, every other list feed in pages of 1000.
DEFAULT_PAGE_LIMIT = 1000
ADSET_PAGE_LIMIT = 500


def http_transport(base_url: str, access_token: str, timeout: float = 60.0) -> Transport:
    """Transport over HTTPS to ``base_url``. Parameters and token go into the query of a GET and the body of a POST."""

    def send(request: dict) -> Reply:
        params = dict(request["params"], access_token=access_token)
        url, query = f"{base_url.rstrip('/')}/{request['path'].lstrip('/')}", urllib.parse.urlencode(params)
        if request.get("method", "GET") == "POST":
            call = urllib.request.Request(url, data=query.encode(), method="POST")
        else:
            call = urllib.request.Request(f"{url}?{query}")
        try:
            with urllib.request.urlopen(call, timeout=timeout) as resp:
                return Reply(resp.status, resp.headers.get("Content-Type", ""), resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            return Reply(err.code, err.headers.get("Content-Type", ""), err.read().decode("utf-8", "replace"))

    return send


class _AccountPartition(InputPartition):
    def __init__(self, account_id: str, prefix: str):
        self.account_id = account_id
        self.prefix = prefix


# Options whose names start with this prefix are sent as request parameters, for example
# ``param.breakdowns`` or ``param.time_range`` for hourly insights.
PARAM_PREFIX = "param."


class _ApiReader(DataSourceReader):
    def __init__(self, options: dict, transport_factory):
        self.options = options
        self.transport_factory = transport_factory

    def partitions(self):
        # ``accounts`` are bare account numbers (paths act_<n>/<edge>); ``parents`` are path prefixes used
        # as given, such as ``me`` for the visible ad accounts or business ids for their accounts.
        accounts = [a.strip() for a in self.options.get("accounts", "").split(",") if a.strip()]
        parents = [p.strip() for p in self.options.get("parents", "").split(",") if p.strip()]
        return [_AccountPartition(a, f"act_{a}") for a in accounts] + [_AccountPartition(p, p) for p in parents]

    def read(self, partition: _AccountPartition):
        edge = self.options["edge"]
        limit = int(self.options.get("limit", ADSET_PAGE_LIMIT if edge == "adsets" else DEFAULT_PAGE_LIMIT))
        params = {k[len(PARAM_PREFIX):]: v for k, v in self.options.items() if k.startswith(PARAM_PREFIX)}
        if self.options.get("fields"):
            params["fields"] = self.options["fields"]
        transport = self.transport_factory(self.options)
        result = page_through(transport, f"{partition.prefix}/{edge}", params, limit)
        if result.error is not None:
            # A failed account yields only its error row: rows read before the failure are dropped.
            yield (partition.account_id, edge, None, None, None, None, result.error)
            return
        for call, page_limit, pos, item in result.rows:
            yield (partition.account_id, edge, call, page_limit, pos, item, None)


def api_source(transport_factory, name: str = "adlake_api") -> type[DataSource]:
    """A data source class reading API edges with transports made by ``transport_factory(options)``.

    Register it with ``spark.dataSource.register(api_source(factory))`` and read with
    ``spark.read.format(name).option('edge', 'campaigns').option('accounts', '1,2').load()``. The
    visible ad accounts are ``option('edge', 'adaccounts').option('parents', 'me')``, a business's
    accounts ``option('edge', 'owned_ad_accounts').option('parents', business_ids)``, and hourly spend
    ``option('edge', 'insights')`` with ``param.level``, ``param.breakdowns`` and ``param.time_range``.
    The ``account_id`` column holds the account number, or the parent as given.
    """

    class ApiSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return _ApiReader(self.options, transport_factory)

    return ApiSource


LOOKUP_SCHEMA = "id string, json string, error string"


def lookup_entities(ids: DataFrame, transport_factory, fields: str, partitions: int | None = None) -> DataFrame:
    """Fetch one document per id in column ``id``; one row per id with the document or the error."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for entity_id in pdf["id"]:
                try:
                    reply = transport({"path": str(entity_id), "params": {"fields": fields}})
                    body = json.loads(reply.body)
                    if isinstance(body, dict) and "error" in body:
                        out.append((entity_id, None, str(body["error"].get("message"))))
                    else:
                        out.append((entity_id, reply.body, None))
                except (OSError, ValueError) as exc:
                    out.append((entity_id, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["id", "json", "error"])

    src = ids.select("id")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(fetch, LOOKUP_SCHEMA)


SUBMIT_SCHEMA = "account_id string, chunk_from date, chunk_to date, report_id string, status string, error string"


def submit_reports(plan: DataFrame, transport_factory, partitions: int | None = None) -> DataFrame:
    """Start one asynchronous ad-level daily report per planned (account, chunk); status per row.

    Each row's outcome is independent, so one failed submission loses no other report id. Write the
    result at once (and keep speculation off): a retried task would start its reports again.
    """

    def submit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for acct, start, end in zip(pdf["account_id"], pdf["chunk_from"], pdf["chunk_to"]):
                params = {
                    "level": "ad",
                    "time_increment": 1,
                    "time_range": json.dumps({"since": str(start), "until": str(end)}),
                }
                try:
                    reply = transport({"path": f"{acct}/insights", "params": params, "method": "POST"})
                    body = json.loads(reply.body)
                    if isinstance(body, dict) and body.get("report_run_id"):
                        out.append((acct, start, end, str(body["report_run_id"]), "submitted", None))
                    else:
                        err = body.get("error", {}) if isinstance(body, dict) else {}
                        out.append((acct, start, end, None, "failed", str(err.get("message", reply.body))))
                except (OSError, ValueError) as exc:
                    out.append((acct, start, end, None, "failed", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["account_id", "chunk_from", "chunk_to", "report_id", "status", "error"])

    src = plan.select("account_id", "chunk_from", "chunk_to")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(submit, SUBMIT_SCHEMA)


def submitted_events(submissions: DataFrame) -> DataFrame:
    """Job-log rows ('submitted' or 'failed') for the outcome of each submission."""
    return submissions.select(
        F.coalesce("report_id", F.concat_ws(":", "account_id", F.col("chunk_from").cast("string"))).alias("report_id"),
        "account_id",
        "chunk_from",
        "chunk_to",
        "status",
        F.current_timestamp().alias("ts"),
        "error",
    )
