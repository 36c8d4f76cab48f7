"""Table metadata recorded in a release: schema, partitioning and bucketing, and partition locations."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by the integer columns `partition_by`, with `buckets` buckets per partition on `bucket_by`."""

    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = 0


@dataclass(frozen=True)
class TableLayout:
    """Table metadata. `folders` maps each partition (e.g. `order_year=2024`, or `""` if unpartitioned) to its path."""

    types: dict[str, str]
    arrangement: PartitionSpec
    folders: dict[str, str]
    last_serial: int = 0

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    @classmethod
    def from_dict(cls, data: dict) -> TableLayout:
        partition_spec = data["arrangement"] | {
            "partition_by": tuple(data["arrangement"]["partition_by"])
        }
        return cls(**data | {"arrangement": PartitionSpec(**partition_spec)})
