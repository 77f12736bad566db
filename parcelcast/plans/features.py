"""Model inputs from cleaned sales, as one fitted and saveable ``PipelineModel``.

Stages, each built only when the feature list needs it:

1. ``SQLTransformer`` - TotalSF and Qual_LivArea as 64-bit sums, PricePerSF as
   a quotient that is null on a zero area.
2. ``FillValues`` - nulls of lot_frontage, full_bath and PricePerSF become the
   column's exact lower median, fitted on the rows given; types stay.
3. ``StringIndexerModel`` - neighborhood and house style positions in their
   frequency-ordered vocabularies; null or unseen labels get the vocabulary
   size.
4. ``PolynomialTerms`` - ``[gr_liv_area, gr_liv_area²]``.
5. ``ArrayAssembler`` - the feature array in list order, plus a vector copy.

Fitting runs two aggregation jobs (medians, vocabularies); only one value per
column and the label lists reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from parcelcast.operators.quantiles import median_fill_values
from parcelcast.operators.stages import ArrayAssembler, FillValues, PolynomialTerms
from parcelcast.operators.vocabulary import index_model, vocabulary_lists
from parcelcast.plans import recipe

FEATURES = "features"
FEATURES_VECTOR = "features_vec"


def _as_bigint_sum(columns: Sequence[str]) -> str:
    return " + ".join(f"CAST(`{c}` AS BIGINT)" for c in columns)


def derive_statement(with_price_per_sf: bool) -> str:
    """SQL of the derive stage: area sum, quality sum and, if asked, price per area."""
    total = _as_bigint_sum(recipe.TOTAL_SF_TERMS)
    parts = [
        f"{total} AS `{recipe.TOTAL_SF}`",
        f"{_as_bigint_sum(recipe.QUAL_LIV_AREA_TERMS)} AS `{recipe.QUAL_LIV_AREA}`",
    ]
    if with_price_per_sf:
        parts.insert(
            1,
            f"try_divide(CAST(`{recipe.LABEL}` AS DOUBLE), CAST({total} AS DOUBLE)) "
            f"AS `{recipe.PRICE_PER_SF}`",
        )
    return f"SELECT *, {', '.join(parts)} FROM __THIS__"


def feature_inputs(features: Sequence[str]) -> list[str]:
    """Cleaned-table columns that the pipeline for ``features`` reads (label excluded)."""
    needed = set()
    for f in features:
        if f == recipe.TOTAL_SF:
            needed.update(recipe.TOTAL_SF_TERMS)
        elif f == recipe.QUAL_LIV_AREA:
            needed.update(recipe.QUAL_LIV_AREA_TERMS)
        elif f == recipe.PRICE_PER_SF:
            needed.update(recipe.TOTAL_SF_TERMS)
        elif f == recipe.LIVING_AREA_POLY:
            needed.add(recipe.LIVING_AREA)
        elif f in recipe.CATEGORY_INDEXES.values():
            needed.update(k for k, v in recipe.CATEGORY_INDEXES.items() if v == f)
        else:
            needed.add(f)
    # The derive stage always computes the two sums.
    needed.update(recipe.TOTAL_SF_TERMS)
    needed.update(recipe.QUAL_LIV_AREA_TERMS)
    return sorted(needed)


def fit_feature_pipeline(
    df: DataFrame,
    features: Sequence[str] = tuple(recipe.FEATURE_SET_ONE),
    handle_invalid: str = "keep",
    assemble_invalid: str = "error",
    vector: bool = True,
) -> PipelineModel:
    """Fit medians and vocabularies on ``df`` and return the feature ``PipelineModel``.

    ``df`` holds cleaned rows. Statistics are fitted on exactly the rows given:
    pass training rows only to keep test information out of the features.
    """
    features = list(features)
    uses_ratio = recipe.PRICE_PER_SF in features
    derive = SQLTransformer(statement=derive_statement(uses_ratio))
    stages = [derive]
    derived = derive.transform(df)

    fill_cols = [c for c in recipe.MEDIAN_FILLED if c in features]
    if fill_cols:
        medians = median_fill_values(derived, fill_cols)
        kinds = {f.name: f.dataType.simpleString() for f in derived.schema.fields}
        fills = {
            c: (int(v) if kinds[c] in ("int", "bigint", "smallint", "tinyint") else float(v))
            for c, v in medians.items()
        }
        stages.append(FillValues.of(fills))

    categories = {k: v for k, v in recipe.CATEGORY_INDEXES.items() if v in features}
    if categories:
        vocab = vocabulary_lists(derived, list(categories))
        stages.extend(index_model(vocab, categories, handle_invalid).stages)

    if recipe.LIVING_AREA_POLY in features:
        stages.append(
            PolynomialTerms(inputCols=[recipe.LIVING_AREA], outputCol=recipe.LIVING_AREA_POLY,
                            degree=2)
        )
    stages.append(
        ArrayAssembler(
            inputCols=features,
            outputCol=FEATURES,
            handleInvalid=assemble_invalid,
            vectorCol=FEATURES_VECTOR if vector else None,
        )
    )
    return PipelineModel(stages)


def fitted_statistics(model: PipelineModel) -> dict[str, object]:
    """The medians and vocabularies held by a fitted feature pipeline."""
    out: dict[str, object] = {}
    for stage in model.stages:
        if isinstance(stage, FillValues):
            out["medians"] = stage.fills()
        elif hasattr(stage, "labelsArray"):
            out.setdefault("vocabularies", {})[stage.getInputCol()] = stage.labelsArray[0]
    return out


BUILD_FEATURES_COLUMNS = [
    recipe.KEY, recipe.LABEL, recipe.TOTAL_SF, recipe.PRICE_PER_SF, recipe.QUAL_LIV_AREA,
    "lot_frontage", "full_bath", "Neighborhood_Index", "HouseStyle_Index", FEATURES,
]


def build_features(spark, tables_dir: str) -> "DataFrame":
    """Model inputs for every cleaned sale row, with statistics fitted on those rows."""
    from parcelcast.plans.cleaning import preprocess_sales

    cleaned = preprocess_sales(spark, tables_dir)
    model = fit_feature_pipeline(cleaned, recipe.FEATURE_SET_ONE, vector=False)
    return model.transform(cleaned).select(*BUILD_FEATURES_COLUMNS)


def _vocab_sql(column: str) -> str:
    return (f"SELECT {column} AS label, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 "
            f"AS pos FROM derived WHERE {column} IS NOT NULL GROUP BY {column}")


BUILD_FEATURES_SQL = f"""
WITH cleaned AS (
  SELECT *, CAST(2024 - year_built AS DOUBLE) AS Age FROM house_sales
  WHERE garage_cars IS NOT NULL AND garage_area IS NOT NULL AND total_bsmt_sf IS NOT NULL
),
derived AS (
  SELECT *, CAST(gr_liv_area AS BIGINT) + total_bsmt_sf + garage_area AS TotalSF,
         CASE WHEN CAST(gr_liv_area AS BIGINT) + total_bsmt_sf + garage_area = 0 THEN NULL
              ELSE sale_price / (CAST(gr_liv_area AS BIGINT) + total_bsmt_sf + garage_area) END
           AS PricePerSF,
         CAST(overall_qual AS BIGINT) + gr_liv_area AS Qual_LivArea
  FROM cleaned
),
medians AS (
  SELECT quantile_disc(lot_frontage, 0.5) AS m_lf, quantile_disc(full_bath, 0.5) AS m_fb,
         quantile_disc(PricePerSF, 0.5) AS m_pp FROM derived
),
vn AS ({_vocab_sql('neighborhood')}),
vh AS ({_vocab_sql('house_style')}),
filled AS (
  SELECT d.sale_id, d.sale_price, d.TotalSF, coalesce(d.PricePerSF, m.m_pp) AS PricePerSF,
         d.Qual_LivArea, coalesce(d.lot_frontage, m.m_lf) AS lot_frontage,
         coalesce(d.full_bath, m.m_fb) AS full_bath,
         CAST(coalesce(vn.pos, (SELECT count(*) FROM vn)) AS DOUBLE) AS Neighborhood_Index,
         CAST(coalesce(vh.pos, (SELECT count(*) FROM vh)) AS DOUBLE) AS HouseStyle_Index,
         d.overall_qual, d.gr_liv_area, d.garage_cars, d.garage_area, d.total_bsmt_sf,
         d.year_built, d.year_remod_add, d.lot_area, d.Age, d.fireplaces
  FROM derived d CROSS JOIN medians m
  LEFT JOIN vn ON vn.label = d.neighborhood
  LEFT JOIN vh ON vh.label = d.house_style
)
SELECT sale_id, sale_price, TotalSF, PricePerSF, Qual_LivArea, lot_frontage, full_bath,
       Neighborhood_Index, HouseStyle_Index,
       [CAST(overall_qual AS DOUBLE), gr_liv_area, garage_cars, garage_area, total_bsmt_sf,
        year_built, year_remod_add, TotalSF, PricePerSF, Qual_LivArea, gr_liv_area,
        CAST(gr_liv_area AS DOUBLE) * gr_liv_area, lot_area, full_bath, Age, lot_frontage,
        fireplaces, Neighborhood_Index, HouseStyle_Index] AS features
FROM filled
"""
