"""Reports as CSV files for spreadsheets: readable column labels, one file per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.plans.sinks import output_path

# Column labels of each report; the pivots go on with one column per period.
LABELS = {
    "宿泊施設CVR分析": "期間,施設名,アクティブユーザー数,コンバージョン数,CVR,CVR（広告流入除く）,CVR変化率,CVR（広告流入除く）変化率,説明",
    "予約ファネル分析": "期間,施設名,HP訪問者,プラン選択,予約内容入力,個人情報入力,予約完了,説明",
    "流入元分析": "期間,施設名,流入元,ユーザー数,コンバージョン数,CVR,割合,説明",
    "ユーザー属性分析": "期間,施設名,属性タイプ,属性値,ユーザー数,コンバージョン数,CVR,割合,説明",
    "CVRピボットテーブル": "施設名",
    "ファネルピボットテーブル": "指標,施設名",
    "宿泊施設一覧": "施設名,BigQueryデータセット,テーブルプレフィックス,説明,有効",
    "宿泊施設パフォーマンスサマリー": "施設名,最新CVR,最新ユーザー数,最新予約数,最新月,パフォーマンス",
}

# Quotes are doubled, as spreadsheets expect, and no blank is trimmed.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def column_labels(name: str, report: DataFrame) -> list[str]:
    """The labels of a report's columns after row_no."""
    labels = LABELS[name].split(",")
    return labels + report.columns[1 + len(labels) :]


def write_labelled(report: DataFrame, labels: list[str], root: str, name: str) -> int:
    """Replace output `name` by one CSV file in row_no order, without row_no; return its data rows.

    A report for a spreadsheet fits one file, so a single task writes it.
    """
    ordered = report.repartition(1).sortWithinPartitions("row_no").drop("row_no").toDF(*labels)
    ordered.write.mode("overwrite").options(**CSV).csv(output_path(root, name))
    return read_labelled(report.sparkSession, root, name).count()


def read_labelled(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A labelled report as text; NULL and empty cells are both ''."""
    return spark.read.options(**CSV, multiLine=True).csv(output_path(root, name)).fillna("")
