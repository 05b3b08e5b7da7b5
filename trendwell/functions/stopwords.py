"""Stop words removed before keyword counting."""

from __future__ import annotations

# The 1,116 distinct Spanish and English stop words, plus the retweet marker
# "rt", that keyword summaries drop.  Sorted by byte value; whitespace-separated.
STOP_WORDS_TEXT = """
a a's able about above according accordingly across actually actualmente acuerdo adelante ademas además
adrede afirmó after afterwards again against agregó ahi ahora ahí ain't al algo alguna algunas alguno
algunos algún all alli allow allows allí almost alone along already alrededor also although always am
ambos among amongst ampleamos an and another antano antaño ante anterior antes any anybody anyhow anyone
anything anyway anyways anywhere apart apenas appear appreciate appropriate aproximadamente aquel
aquella aquellas aquello aquellos aqui aquél aquélla aquéllas aquéllos aquí are aren't around arriba
arribaabajo as aseguró asi aside ask asking associated así at atras aun aunque available away awfully
ayer añadió aún b bajo bastante be became because become becomes becoming been before beforehand behind
being believe below beside besides best better between beyond bien both breve brief buen buena buenas
bueno buenos but by c c'mon c's cada came can can't cannot cant casi cause causes cerca certain
certainly changes cierta ciertas cierto ciertos cinco claro clearly co com come comentó comes como con
concerning conmigo conocer conseguimos conseguir consequently consider considera considering consideró
consigo consigue consiguen consigues contain containing contains contigo contra corresponding cosas
could couldn't course creo cual cuales cualquier cuando cuanta cuantas cuanto cuantos cuatro cuenta
currently cuál cuáles cuándo cuánta cuántas cuánto cuántos cómo d da dado dan dar de debajo debe deben
debido decir definitely dejó del delante demasiado demás dentro deprisa described desde despacio despite
despues después detras detrás dia dias dice dicen dicho did didn't dieron diferente diferentes different
dijeron dijo dio do does doesn't doing don't donde done dos down downwards durante during día días dónde
e each edu eg eight either ejemplo el ella ellas ello ellos else elsewhere embargo empleais emplean
emplear empleas empleo en encima encuentra enfrente enough enseguida entirely entonces entre era eramos
eran eras eres es esa esas ese eso esos especially esta estaba estaban estado estados estais estamos
estan estar estará estas este esto estos estoy estuvo está están et etc even ever every everybody
everyone everything everywhere ex exactly example except excepto existe existen explicó expresó f far
few fifth fin final first five followed following follows for former formerly forth four from fue fuera
fueron fui fuimos further furthermore g general get gets getting given gives go goes going gone got
gotten gran grandes greetings gueno h ha haber habia habla hablan habrá había habían hace haceis hacemos
hacen hacer hacerlo haces hacia haciendo had hadn't hago han happens hardly has hasn't hasta have
haven't having hay haya he he's hecho hello help hemos hence her here here's hereafter hereby herein
hereupon hers herself hi hicieron him himself his hither hizo hopefully horas how howbeit however hoy
hubo i i'd i'll i'm i've ie if ignored igual immediate in inasmuch inc incluso indeed indicate indicated
indicates indicó informo informó inner insofar instead intenta intentais intentamos intentan intentar
intentas intento into inward ir is isn't it it'd it'll it's its itself j junto just k keep keeps kept
know known knows l la lado largo las last lately later latter latterly le least lejos les less lest let
let's like liked likely little llegó lleva llevar lo look looking looks los ltd luego lugar m mainly mal
manera manifestó many mas may maybe mayor me mean meanwhile mediante medio mejor mencionó menos menudo
merely mi mia mias mientras might mio mios mis misma mismas mismo mismos modo momento more moreover most
mostly much mucha muchas mucho muchos must muy my myself más mí mía mías mío míos n nada nadie name
namely nd near nearly necessary need needs neither never nevertheless new next ni nine ninguna ningunas
ninguno ningunos ningún no nobody non none noone nor normally nos nosotras nosotros not nothing novel
now nowhere nuestra nuestras nuestro nuestros nueva nuevas nuevo nuevos nunca o obviously ocho of off
often oh ok okay old on once one ones only onto or os other others otherwise otra otras otro otros ought
our ours ourselves out outside over overall own p pais para parece parte particular particularly partir
pasada pasado paìs peor per perhaps pero pesar placed please plus poca pocas poco pocos podeis podemos
poder podria podriais podriamos podrian podrias podrá podrán podría podrían poner por porque posible
possible presumably primer primera primero primeros principalmente probably pronto propia propias propio
propios provides proximo próximo próximos pudo pueda puede pueden puedo pues q qeu que quedó queremos
quien quienes quiere quite quiza quizas quizá quizás quién quiénes qué qv r raras rather rd re realizado
realizar realizó really reasonably regarding regardless regards relatively repente respectively respecto
right rt s sabe sabeis sabemos saben saber sabes said salvo same saw say saying says se sea sean second
secondly see seeing seem seemed seeming seems seen segun segunda segundo según seis self selves sensible
sent ser sera serious seriously será serán sería seven several señaló shall she should shouldn't si sido
siempre siendo siete sigue siguiente sin since sino six so sobre sois sola solamente solas solo solos
some somebody somehow someone something sometime sometimes somewhat somewhere somos son soon sorry soy
soyos specified specify specifying still su sub such sup supuesto sure sus suya suyas suyo sé sí sólo t
t's take taken tal tambien también tampoco tan tanto tarde te tell temprano tendrá tendrán tends teneis
tenemos tener tenga tengo tenido tenía tercera th than thank thanks thanx that that's thats the their
theirs them themselves then thence there there's thereafter thereby therefore therein theres thereupon
these they they'd they'll they're they've think third this thorough thoroughly those though three
through throughout thru thus ti tiempo tiene tienen to toda todas todavia todavía todo todos together
too took total toward towards trabaja trabajais trabajamos trabajan trabajar trabajas trabajo tras trata
través tres tried tries truly try trying tu tus tuvo tuya tuyas tuyo tuyos twice two tú u ultimo un una
unas under unfortunately unless unlikely uno unos until unto up upon us usa usais usamos usan usar usas
use used useful uses using uso usted ustedes usually uucp v va vais valor value vamos van varias varios
various vaya veces ver verdad verdadera verdadero very vez via viz vosotras vosotros voy vs vuestra
vuestras vuestro vuestros w want wants was wasn't way we we'd we'll we're we've welcome well went were
weren't what what's whatever when whence whenever where where's whereafter whereas whereby wherein
whereupon wherever whether which while whither who who's whoever whole whom whose why will willing wish
with within without won't wonder would wouldn't x y ya yes yet yo you you'd you'll you're you've your
yours yourself yourselves z zero él ésa ésas ése ésos ésta éstas éste éstos última últimas último
últimos
"""

STOP_WORDS: tuple[str, ...] = tuple(STOP_WORDS_TEXT.split())
